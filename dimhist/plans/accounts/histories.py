"""Jobs that build account history from dated records: feed replays, rollbacks, backfills and other sources."""

from collections.abc import Collection
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, to_date, when

from dimhist.functions.columns import all_not_null, concat_matching_labels, pack_struct
from dimhist.functions.compare import differs
from dimhist.jobs.catch_up import catch_up, replay_feed, withdraw_load
from dimhist.jobs.load import get_live_table
from dimhist.jobs.schedule import read_ledger, scheduled_load
from dimhist.operators.backfill import backfill
from dimhist.operators.bitemporal import build_bitemporal_history
from dimhist.operators.history import build_dimension, build_history
from dimhist.operators.sequences import group_and_order, lag_row
from dimhist.operators.staging import snapshot, collect_snapshot_dates
from dimhist.operators.time_joins import overlap_join
from dimhist.plans.accounts import ACCOUNT_KEY, FEED_DIM_SPEC, LAST_LOAD_DATE
from dimhist.plans.tables import (
    SPECS_DIR,
    prepare_warehouse,
    read,
    get_results_database,
    store,
)
from dimhist.sources.catalog import Warehouse
from dimhist.sources.scratch import new_scratch_path, tidying_up, unique_suffix
from dimhist.spec import DimensionSpec, LoadSpec

FEED_SPEC_PATH = SPECS_DIR / "account_feed.json"

PROFILE_DIM_SPEC = DimensionSpec.of(
    ACCOUNT_KEY,
    type2="tier credit_limit paperless renews_on verified_at card_token channels address settings".split(),
    type1=["risk"],
    unordered=["settings"],
    rank_by=["row_id"],
)

LATE_RUN_DATE = date(2014, 6, 10)
FAULTY_RUN_DATE = date(2015, 6, 26)
QUARTERLY_BACKUP_DATES = tuple(date(2015, month, 26) for month in (3, 6, 9, 12))


def account_feed_replay(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replay the feed into the dimension in one pass, quarantining rows with unparseable or stale dates."""
    spec = LoadSpec.from_file(FEED_SPEC_PATH)
    return replay_feed(
        prepare_warehouse(spark, data_dir, spec, warehouse), spec, after=LAST_LOAD_DATE
    )


def rollback_and_reload(
    spark: SparkSession,
    data_dir: str,
    faulty: date = FAULTY_RUN_DATE,
    backups_before: Collection[date] | None = None,
    *,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load the full feed with backups, then roll back the faulty run and reload the later runs.

    By default, backups are taken before the faulty run and before the last run of each quarter.
    The rollback is a no-op if the faulty run was never loaded.
    """
    spec = replace(LoadSpec.from_file(FEED_SPEC_PATH), share_history=True)
    warehouse = prepare_warehouse(spark, data_dir, spec, warehouse)
    backups_before = (
        [*QUARTERLY_BACKUP_DATES, faulty] if backups_before is None else backups_before
    )
    dimension = catch_up(
        warehouse, spec, after=LAST_LOAD_DATE, backups_before=backups_before
    )
    if (
        faulty <= LAST_LOAD_DATE
        or snapshot(read(spark, data_dir, "account_feed"), "run_date", faulty).isEmpty()
    ):
        return dimension
    return withdraw_load(warehouse, spec, faulty, backups_before=backups_before)


def scheduled_load_ledger(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run a separate scheduled load for each feed date, rerun the last one, and return the run ledger.

    The only state shared between runs is what is stored under ``folder``.
    """
    spec = LoadSpec.from_file(FEED_SPEC_PATH)
    root = folder or new_scratch_path(spark, "warehouse")
    with Warehouse.opened(spark, root) as warehouse:
        store(
            warehouse.create_database(spec.source_database), data_dir, spec.source_table
        )
        if not warehouse.create_database(spec.target_database).tables():
            dimension = read(spark, data_dir, spec.target_table)
            get_live_table(warehouse, spec).write_state(
                spec.target_table, dimension, LAST_LOAD_DATE
            )
    run_dates = collect_snapshot_dates(
        read(spark, data_dir, spec.source_table), spec.snapshot_column
    )
    for run_date in run_dates + run_dates[-1:]:
        scheduled_load(spark, root, run_date, FEED_SPEC_PATH)
    return read_ledger(Warehouse(spark, root, alias=f"run_{unique_suffix()}_"), spec)


@tidying_up()
def late_snapshot_backfill(
    spark: SparkSession,
    data_dir: str,
    run_date: date = LATE_RUN_DATE,
    *,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Backfill a late-arriving snapshot, splitting the versions it conflicts with, and write the result."""
    late_snapshot = snapshot(
        read(spark, data_dir, "account_feed"), "run_date", run_date
    )
    backfilled = backfill(
        read(spark, data_dir, "account_dim"), late_snapshot, FEED_DIM_SPEC, run_date
    )
    return get_results_database(spark, warehouse).write(
        "account_dim_backfilled", backfilled
    )


def history_from_change_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build history using each change's event time instead of its run date."""
    records = read(spark, data_dir, "account_feed").where(all_not_null(ACCOUNT_KEY))
    return build_history(records, FEED_DIM_SPEC, "timestamp_test")


@tidying_up()
def history_bitemporal(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write bitemporal history (valid time and transaction time) so that past reports can be reproduced."""
    feed = read(spark, data_dir, "account_feed").drop("run_date")
    history = build_bitemporal_history(
        feed, ACCOUNT_KEY, "timestamp_test", "received_at", "record_id"
    )
    output = history.select("record_id", *history.drop("record_id").columns)
    return get_results_database(spark, warehouse).write(
        "account_history_bitemporal", output
    )


@tidying_up()
def merge_all_types(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the profile dimension, which covers all data types, and list the changed columns of each version."""
    dimension = build_dimension(
        read(spark, data_dir, "account_profiles"), PROFILE_DIM_SPEC, "snapshot_date"
    )
    stored_dimension = get_results_database(spark, warehouse).write(
        "account_profile_dim", dimension
    )
    type2_columns = [field.target for field in PROFILE_DIM_SPEC.type2]
    versions = stored_dimension.withColumns(
        {"_day": to_date("begin_date"), "_now": pack_struct(type2_columns)}
    )
    versions = (
        group_and_order(versions, ACCOUNT_KEY, ["_day"])
        .scan(_before=lag_row(type2_columns))
        .rows
    )
    changed_columns = concat_matching_labels(
        {
            f.target: differs("_before", "_now", [f], stored_dimension.schema)
            for f in PROFILE_DIM_SPEC.type2
        }
    )
    output_columns = [
        "version",
        "begin_date",
        "end_date",
        "tier",
        "credit_limit",
        "risk",
    ]
    return versions.select(
        *ACCOUNT_KEY,
        *output_columns,
        when(isnotnull("_before"), changed_columns).alias("changed"),
    )


def histories_temporal_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join account versions to the profile tier history, splitting validity intervals when either side changes."""
    tier_spec = DimensionSpec.of(
        ACCOUNT_KEY, type2=["tier"], rank_by=PROFILE_DIM_SPEC.rank_by
    )
    tier_history = build_history(
        read(spark, data_dir, "account_profiles"), tier_spec, "snapshot_date"
    )
    versions = read(spark, data_dir, "account_dim").select(
        "key", *ACCOUNT_KEY, "city", "salary", "begin_date", "end_date"
    )
    return overlap_join(versions, tier_history, ACCOUNT_KEY).drop(
        "begin_date", "end_date"
    )
