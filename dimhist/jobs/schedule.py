"""Scheduled loads: each run date gets its own process, and runs share only a root directory."""

import logging
from datetime import date
from functools import partial, reduce
from pathlib import Path

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from dimhist.errors import LoadRejectedError
from dimhist.functions.dates import to_run_date
from dimhist.jobs.load import get_live_table, load_and_publish, read_snapshot
from dimhist.layout import filter_open_rows
from dimhist.operators.reconcile import count_rows_per_table
from dimhist.operators.staging import cast_natural_key
from dimhist.sources.catalog import Warehouse
from dimhist.spec import LoadSpec

log = logging.getLogger(__name__)

LEDGER_SCHEMA = "run_number int, load_date date, status string, n_staged bigint, n_new bigint, n_closed bigint, n_rows bigint"


def scheduled_load(
    spark: SparkSession,
    root: str,
    run_date: str | date,
    spec_path: str | Path,
    prefix: str = "",
) -> Row:
    """Load and publish one run date in the warehouse at ``root``, and return the new ledger entry.

    The status is ``refused`` if the date is not after the last load or the load fails the spec's checks.
    If a run was interrupted after publishing, the next run for that date records the load.
    """
    spec = LoadSpec.from_file(spec_path)
    load_date = to_run_date(run_date)
    with Warehouse.opened(spark, root, prefix) as warehouse:
        live_table = get_live_table(warehouse, spec)
        ledger_df = read_ledger(warehouse, spec)
        run_count, last_recorded_date = ledger_df.selectExpr(
            "count(*)", "max(IF(status = 'loaded', load_date, NULL))"
        ).first()
        try:
            load_and_publish(warehouse, spec, load_date)
        except LoadRejectedError as error:
            log.warning("%s: %s", load_date, error)
        is_loaded = (
            last_recorded_date != load_date
            and live_table.last_load() == load_date
            and live_table.database.has(live_table.backup_name(load_date))
        )

        after_df = live_table.read()
        before_df = (
            live_table.database.read(live_table.backup_name(load_date))
            if is_loaded
            else after_df
        )
        staged_df = read_snapshot(warehouse, spec, load_date).select(
            *cast_natural_key(spec.dimension, after_df.schema)
        )
        counts = _counts(staged_df, before_df, after_df, is_loaded)
        entry = Row(*ledger_df.columns)(
            run_count + 1, load_date, "loaded" if is_loaded else "refused", *counts
        )
        entry_df = spark.range(1).select(*map(lit, entry))
        live_table.database.write(
            _ledger_table_name(spec),
            ledger_df.union(entry_df).coalesce(1),
            replace=True,
        )
        return entry


def read_ledger(warehouse: Warehouse, spec: LoadSpec) -> DataFrame:
    """Return one row per scheduled run, with counts of staged members, new members, closed rows and total rows."""
    database = warehouse.database(spec.target_database)
    if database.has(_ledger_table_name(spec)):
        return database.read(_ledger_table_name(spec))
    null_row = lit(None).cast(StructType.fromDDL(LEDGER_SCHEMA)).alias("row")
    return warehouse.spark.range(0).select(null_row).select("row.*")


def _counts(
    staged_df: DataFrame, before_df: DataFrame, after_df: DataFrame, is_loaded: bool
) -> Row:
    """Compute the four ledger counts by summing per-row contributions from the three tables."""
    # A rejected run adds no members, so skip the lookup of existing keys.
    existing_keys_df = filter_open_rows(
        before_df if is_loaded else before_df.limit(0)
    ).select(*staged_df.columns)
    members_df = count_rows_per_table(staged=staged_df, known=existing_keys_df).where(
        "n_staged > 0"
    )
    contributions = [
        members_df.selectExpr(
            "1 AS n_staged", f"int({is_loaded} AND n_known = 0) AS n_new"
        ),
        after_df.selectExpr("int(end_date IS NOT NULL) AS n_closed", "1 AS n_rows"),
        before_df.selectExpr("-int(end_date IS NOT NULL) AS n_closed"),
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), contributions)
        .groupBy()
        .sum()
        .fillna(0)
        .first()
    )


def _ledger_table_name(spec: LoadSpec) -> str:
    return f"{spec.target_table}_ledger"
