"""Jobs that load a single snapshot into the stored account dimension."""

import logging
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dimhist.errors import LoadRejectedError
from dimhist.functions.dates import to_run_date
from dimhist.jobs.dry_run import dry_run
from dimhist.jobs.load import (
    first_load,
    get_live_table,
    load,
    load_and_publish,
    raise_on_problems,
)
from dimhist.operators.merge import change_set, upsert
from dimhist.operators.preflight import find_problems
from dimhist.plans.accounts import ACCOUNT_DIM_SPEC, LAST_LOAD_DATE, RUN_DATE
from dimhist.plans.tables import (
    SPECS_DIR,
    attach,
    prepare_warehouse,
    read,
    get_results_database,
)
from dimhist.sources.catalog import Warehouse
from dimhist.sources.scratch import materialize, tidying_up
from dimhist.spec import LoadSpec, ValidationPolicy

log = logging.getLogger(__name__)

STAGE_SPEC_PATH = SPECS_DIR / "account_stage.json"
IMPORT_SPEC_PATH = SPECS_DIR / "account_import.json"


def account_load_job(
    spark: SparkSession,
    data_dir: str,
    run_date: str | date = "12/26/2014",
    spec_path: str | Path = STAGE_SPEC_PATH,
    *,
    files: int | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run the load defined by a JSON spec and return the new output table."""
    spec = LoadSpec.from_file(spec_path)
    load_date = to_run_date(run_date)
    return load(
        prepare_warehouse(spark, data_dir, spec, warehouse),
        spec,
        load_date,
        files=files,
    )


def merge_mapped_columns(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the import table, mapping column names and narrowing types. Rows that fail the cast are quarantined."""
    return account_load_job(
        spark, data_dir, RUN_DATE, IMPORT_SPEC_PATH, warehouse=warehouse
    )


def load_with_quarantine(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load valid accounts and quarantine the staged rows of accounts that fail validation."""
    spec = replace(
        LoadSpec.from_file(STAGE_SPEC_PATH), on_problems=ValidationPolicy.QUARANTINE
    )
    return load(prepare_warehouse(spark, data_dir, spec, warehouse), spec, RUN_DATE)


def account_first_load(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the initial load, creating the dimension and its database from the staged snapshot."""
    spec = LoadSpec.from_file(STAGE_SPEC_PATH)
    warehouse = warehouse or Warehouse.scratch(spark)
    attach(warehouse.create_database(spec.source_database), data_dir, spec.source_table)
    return first_load(warehouse, spec, RUN_DATE)


def account_load_publish(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load and publish, then return the union of the live table and its backup, labeled by ``table_name``."""
    spec = LoadSpec.from_file(STAGE_SPEC_PATH)
    warehouse = prepare_warehouse(spark, data_dir, spec, warehouse)
    load_and_publish(warehouse, spec, RUN_DATE)
    live_table = get_live_table(warehouse, spec)
    live_df, backup_df = (
        live_table.database.read(table).select(lit(table).alias("table_name"), "*")
        for table in (live_table.name, live_table.backup_name(RUN_DATE))
    )
    return live_df.unionByName(backup_df)


def account_load_shared_history(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the dimension's closed rows separately, then load and publish without copying them."""
    spec = replace(LoadSpec.from_file(STAGE_SPEC_PATH), share_history=True)
    warehouse = prepare_warehouse(spark, data_dir, spec, warehouse)
    live_table = get_live_table(warehouse, spec)
    if live_table.last_load() is None:
        live_table.write_state(
            live_table.name, live_table.read(), LAST_LOAD_DATE, replace=True
        )
    return load_and_publish(warehouse, spec, RUN_DATE)


@tidying_up()
def merge_change_set(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write only the rows that the load inserts or updates, and upsert them into a copy of the dimension."""
    dimension = read(spark, data_dir, "account_dim")
    database = get_results_database(spark, warehouse)
    changes = change_set(
        dimension, read(spark, data_dir, "account_stage"), ACCOUNT_DIM_SPEC, RUN_DATE
    )
    changes = database.write("account_dim_changes", changes, replace=True)
    dimension_copy = (
        database.read("account_dim_copy")
        if database.has("account_dim_copy")
        else dimension
    )
    database.write("account_dim_copy", upsert(dimension_copy, changes), replace=True)
    return changes


def load_preflight_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the problems that would corrupt the load and log whether it would be rejected. No table is written."""
    dimension = read(spark, data_dir, "account_dim")
    source = read(spark, data_dir, "account_stage")
    problems = materialize(find_problems(dimension, source, ACCOUNT_DIM_SPEC, RUN_DATE))
    try:
        raise_on_problems(problems)
    except LoadRejectedError as error:
        log.warning("%s: %s", RUN_DATE, error)
    else:
        log.info("%s: the load may go ahead", RUN_DATE)
    return problems


def load_specs_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every stored spec and count the changes each valid spec would make to the dimension."""
    tables = {
        name: read(spark, data_dir, name) for name in ("account_stage", "account_dim")
    }
    return dry_run(
        read(spark, data_dir, "load_specs"),
        tables,
        "account_stage",
        "account_dim",
        ACCOUNT_DIM_SPEC.rank_by,
    )
