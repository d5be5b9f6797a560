"""Data retention jobs: archive the account database and erase the data of long-inactive accounts."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from dimhist.functions.dates import moment
from dimhist.jobs.retention import erase, retire
from dimhist.plans.accounts import ACCOUNT_KEY, ACCOUNT_DIM_SPEC
from dimhist.plans.tables import read, get_results_database, store
from dimhist.sources.catalog import Warehouse

_DIMENSION_TABLES = ("account_dim", "account_dim_backup")


def database_retire(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Archive the dimension's database and return the resulting table inventory across all databases."""
    warehouse = warehouse or Warehouse.scratch(spark)
    if not warehouse.database("archive_db").exists():
        store(warehouse.create_database("source_db"), data_dir, "account_stage")
        store(warehouse.create_database("target_db"), data_dir, *_DIMENSION_TABLES)
    retire(warehouse.database("target_db"), warehouse.create_database("archive_db"))

    databases = {
        name: warehouse.database(name)
        for name in ("source_db", "target_db", "archive_db")
    }
    count_exprs = ["count(*) AS n_rows", "count(DISTINCT account_number) AS n_accounts"]
    inventory_dfs = (
        database.read(table).selectExpr(
            f"'{name}' AS database_name", f"'{table}' AS table_name", *count_exprs
        )
        for name, database in databases.items()
        if database.exists()
        for table in database.tables()
    )
    return reduce(DataFrame.unionByName, inventory_dfs)


def departed_accounts_erase(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2014, 6, 26),
    *,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Erase inactive accounts' attributes in stored copies of the dimension and its backup, and return their union.

    An account is inactive if it is absent from staging and has no posting or new version on or after the cutoff.
    """
    database = get_results_database(spark, warehouse)
    store(database, data_dir, *_DIMENSION_TABLES)
    activity_dfs = [
        *(
            database.read(table).select(*ACCOUNT_KEY, "begin_date")
            for table in _DIMENSION_TABLES
        ),
        read(spark, data_dir, "account_postings").select(*ACCOUNT_KEY, "posted_at"),
        read(spark, data_dir, "account_stage").select(*ACCOUNT_KEY, moment(cutoff)),
    ]
    last_seen_df = (
        reduce(DataFrame.union, activity_dfs)
        .groupBy(*ACCOUNT_KEY)
        .agg(F.max("begin_date").alias("last_seen"))
    )
    inactive_df = last_seen_df.where(
        isnotnull("account_number") & (col("last_seen") < moment(cutoff))
    )
    erase(
        database,
        _DIMENSION_TABLES,
        inactive_df.select(*ACCOUNT_KEY),
        ACCOUNT_DIM_SPEC.attributes,
    )
    live_df, backup_df = (
        database.read(table).select(lit(table).alias("table_name"), "*")
        for table in _DIMENSION_TABLES
    )
    return live_df.unionByName(backup_df)
