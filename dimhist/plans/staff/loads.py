"""Staff feed ETL jobs: deduplication, initial dimension load, schema migration, incremental loads and restore."""

from dataclasses import replace
from datetime import date
from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, rand, struct

from dimhist.functions.dates import (
    format_start_of_day,
    parse_timestamp,
    to_run_date,
    utc_to_est,
)
from dimhist.functions.numbers import to_integer
from dimhist.jobs.catch_up import catch_up
from dimhist.jobs.load import get_live_table, load
from dimhist.layout import VALIDITY_COLUMNS, as_first_versions, filter_open_rows
from dimhist.operators.dedupe import dedupe
from dimhist.operators.history import build_dimension
from dimhist.operators.joins import anti_join
from dimhist.operators.merge import initial_load
from dimhist.operators.migrate import migrate
from dimhist.operators.numbering import assign_surrogate_keys, get_max_surrogate_key
from dimhist.operators.staging import with_snapshot_date, snapshot
from dimhist.operators.views import filter_by_values
from dimhist.plans.staff import MEMBER_KEY
from dimhist.plans.tables import SPECS_DIR, read, get_results_database, stream
from dimhist.sources.catalog import Warehouse
from dimhist.sources.scratch import new_scratch_path, tidying_up
from dimhist.spec import DimensionSpec, LoadSpec
from dimhist.streaming.feeds import FeedDeduplicationJob

STAFF_SPEC_PATH = SPECS_DIR / "employees.json"
FIRST_RUN_DATE = "7/15/2014"

# Deduplication key for the raw feed. Values are compared as unparsed strings.
_FEED_KEY = [*MEMBER_KEY, "run_date"]

# The columns of the migrated feed and dimension, in order.
_MIGRATED_COLUMNS = [
    "first_name",
    "last_name",
    "home_organization",
    "pay_rate_type",
    "pay_rate",
    "double_test",
    "decimal_test",
    "title_description",
    "home_organization_description",
    "organization_level",
    "type_of_representation",
    "gender",
]


def _parse_to_eastern_time(text: Column) -> Column:
    return utc_to_est(parse_timestamp(text))


_FEED_CONVERTERS = {"pay_rate": to_integer}
_DIMENSION_CONVERTERS = _FEED_CONVERTERS | {
    "begin_date": _parse_to_eastern_time,
    "end_date": _parse_to_eastern_time,
}


def employee_feed_dedupe(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate the feed by member and raw run date string, and write it to ``employees_filtered``."""
    deduped_df = dedupe(
        read(spark, data_dir, "employees"), _FEED_KEY, deal_by=_FEED_KEY
    )
    return get_results_database(spark, warehouse).write(
        "employees_filtered", deduped_df, replace=True
    )


def stream_feed_dedupe(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate the feed as a stream. Pass the ``folder`` of a previous run to resume it."""
    feed = stream(spark, data_dir, "employees")
    return FeedDeduplicationJob(
        feed, folder or new_scratch_path(spark, "stream"), MEMBER_KEY, "run_date"
    ).drain()


@tidying_up()
def employee_initial_load(
    spark: SparkSession,
    data_dir: str,
    run_date: str = FIRST_RUN_DATE,
    *,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write the initial staff dimension to ``employee_d``, keeping the raw string types."""
    members_df = dedupe(
        filter_by_values(read(spark, data_dir, "employees"), run_date=run_date).drop(
            "run_date"
        ),
        MEMBER_KEY,
    )
    versions_df = as_first_versions(
        members_df, format_start_of_day(lit(to_run_date(run_date)))
    )
    output_cols = [
        "key",
        *members_df.columns,
        "version",
        "begin_date",
        "end_date",
        "most_recent",
    ]
    return get_results_database(spark, warehouse).write(
        "employee_d",
        assign_surrogate_keys(versions_df, MEMBER_KEY).select(*output_cols),
        replace=True,
    )


def employee_dim_migrate(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Migrate the string-typed dimension to a new table with integer pay, EST timestamps and placeholder attributes."""
    output_cols = ["key", *_MIGRATED_COLUMNS, *VALIDITY_COLUMNS]
    migrated_df = migrate(
        read(spark, data_dir, "employee_dim"),
        output_cols,
        _DIMENSION_CONVERTERS,
        _random_fill_columns(),
    )
    return get_results_database(spark, warehouse).write(
        "employee_d_migrated", migrated_df
    )


def employee_feed_migrate(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the deduplicated feed, cast to the column types of the migrated dimension."""
    deduped_df = dedupe(
        read(spark, data_dir, "employees"), _FEED_KEY, deal_by=_FEED_KEY
    )
    migrated_df = migrate(
        deduped_df,
        [*_MIGRATED_COLUMNS, "run_date"],
        _FEED_CONVERTERS,
        _random_fill_columns(),
    )
    return get_results_database(spark, warehouse).write(
        "employees_migrated", migrated_df, replace=True
    )


def employee_load_job(
    spark: SparkSession,
    data_dir: str,
    run_date: str | date = "11/26/2014",
    spec_path: str | Path = STAFF_SPEC_PATH,
    *,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Migrate one snapshot and the existing dimension into the spec's source and target tables, then run the load."""
    spec = LoadSpec.from_file(spec_path)
    load_date = to_run_date(run_date)
    warehouse = warehouse or Warehouse.scratch(spark)
    source_db, target_db = map(
        warehouse.create_database, (spec.source_database, spec.target_database)
    )
    target_db.require_new(spec.output_table)
    snapshot_df = snapshot(read(spark, data_dir, "employees"), "run_date", load_date)
    source_db.write(
        spec.source_table,
        _deduplicate_and_cast_feed(snapshot_df, spec.dimension),
        replace=True,
    )
    output_cols = [
        "key",
        *spec.dimension.keys,
        *spec.dimension.attributes,
        *VALIDITY_COLUMNS,
    ]
    dimension_df = migrate(
        read(spark, data_dir, "employee_dim"),
        output_cols,
        _DIMENSION_CONVERTERS,
        _random_fill_columns(),
    )
    target_db.write(spec.target_table, dimension_df, replace=True)
    return load(warehouse, spec, load_date)


@tidying_up()
def employee_history_build(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Backfill the dimension from the first snapshot to the latest, taking a backup before each load.

    The live table and its backups share their closed rows. A rerun in the same warehouse skips completed steps.
    """
    spec = replace(LoadSpec.from_file(STAFF_SPEC_PATH), share_history=True)
    first_date = to_run_date(FIRST_RUN_DATE)
    warehouse = warehouse or Warehouse.scratch(spark)
    source_db, target_db = map(
        warehouse.create_database, (spec.source_database, spec.target_database)
    )
    if not source_db.has(spec.source_table):
        typed_df = _deduplicate_and_cast_feed(
            read(spark, data_dir, "employees"), spec.dimension
        )
        # Keep rows clustered by member, not by date: a member's rows compress well together on disk and in shuffles.
        source_db.write(spec.source_table, typed_df)
    live_table = get_live_table(warehouse, spec)
    if not target_db.has(live_table.name) and not live_table.backups():
        members_df = snapshot(
            source_db.read(spec.source_table), spec.snapshot_column, first_date
        )
        initial_df = initial_load(members_df, spec.dimension, first_date)
        live_table.write_state(
            live_table.name,
            migrate(initial_df, initial_df.columns, {"begin_date": utc_to_est}),
            first_date,
        )
    return catch_up(warehouse, spec)


def replay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staff history from the raw feed in a single pass, for rebuilds that need no backups."""
    spec = LoadSpec.from_file(STAFF_SPEC_PATH).dimension
    return build_dimension(
        _deduplicate_and_cast_feed(read(spark, data_dir, "employees"), spec),
        spec,
        "snapshot_date",
    )


def employee_dim_restore(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the history, then restore the dimension from its earliest backup and drop all later table versions."""
    warehouse = warehouse or Warehouse.scratch(spark)
    spec = LoadSpec.from_file(STAFF_SPEC_PATH)
    warehouse.create_database(spec.target_database)
    live_table = get_live_table(warehouse, spec)
    if not live_table.is_being_restored():
        employee_history_build(spark, data_dir, warehouse=warehouse)
    if live_table.backups():
        live_table.restore()
    return live_table.read()


def backup_expiry(
    spark: SparkSession,
    data_dir: str,
    keep_newest: int = 2,
    *,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build the history, expire all but the earliest and newest backups, and report status and bytes freed per table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    employee_history_build(spark, data_dir, warehouse=warehouse)
    live_table = get_live_table(warehouse, LoadSpec.from_file(STAFF_SPEC_PATH))
    table_dates = {live_table.name: None} | {
        live_table.backup_name(backup_date): backup_date
        for backup_date in live_table.backups()
    }
    open_row_dfs = (
        filter_open_rows(live_table.database.read(table)).select(
            lit(table).alias("table")
        )
        for table in table_dates
    )
    open_row_counts = dict(
        reduce(DataFrame.union, open_row_dfs).groupBy("table").count().collect()
    )
    bytes_freed = live_table.expire(keep_newest)

    def build_report_row(table: str, backup_date: date | None) -> Column:
        status = (
            "live"
            if backup_date is None
            else "dropped" if backup_date in bytes_freed else "kept"
        )
        row_struct = struct(
            *map(
                lit,
                (
                    table,
                    backup_date,
                    status,
                    open_row_counts.get(table, 0),
                    bytes_freed.get(backup_date, 0),
                ),
            )
        )
        return row_struct.cast(
            "struct<table_name string, backup_date date, status string, n_open long, bytes_freed long>"
        )

    return spark.range(1).select(
        inline(
            array(
                *(
                    build_report_row(table, backup_date)
                    for table, backup_date in table_dates.items()
                )
            )
        )
    )


def surrogate_keys_repeatable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the next surrogate keys, in natural key order, to feed members not yet in the dimension."""
    dimension_df = read(spark, data_dir, "employee_dim")
    new_members_df = anti_join(
        read(spark, data_dir, "employees").select(*MEMBER_KEY).distinct(),
        dimension_df,
        MEMBER_KEY,
    )
    return assign_surrogate_keys(
        new_members_df, MEMBER_KEY, get_max_surrogate_key(dimension_df)
    )


def _random_fill_columns() -> dict[str, Column]:
    """Return random-value expressions for the two numeric attributes missing from the feed."""
    return {"double_test": rand(), "decimal_test": (100 * rand()).cast("decimal(10,2)")}


def _deduplicate_and_cast_feed(feed_df: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return one row per member and valid snapshot date. Duplicates are ranked as strings, before pay is cast."""
    deduped_df = dedupe(
        with_snapshot_date(feed_df, "run_date"),
        [*MEMBER_KEY, "snapshot_date"],
        deal_by=MEMBER_KEY,
    )
    output_cols = [*(field.source for field in spec.mapped), "snapshot_date"]
    return migrate(deduped_df, output_cols, _FEED_CONVERTERS, _random_fill_columns())
