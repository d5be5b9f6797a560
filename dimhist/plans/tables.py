"""Schemas and readers for the input tables, and the location of the stored load specs."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dimhist.sources.catalog import Database, Warehouse
from dimhist.sources.files import stream_parquet
from dimhist.sources.live import LiveTable
from dimhist.spec import LoadSpec

SPECS_DIR = Path(__file__).parent / "specs"

_STAFF_SCHEMA = """last_name string, first_name string, pay_rate_type string, pay_rate string,
    title_description string, home_organization string, home_organization_description string,
    organization_level string, type_of_representation string, gender string"""
_ACCOUNT_SCHEMA = """account_number string, first_name string, last_name string, city string, children int,
    salary decimal(10,2), double_test double"""
_ACCOUNT_DIM_SCHEMA = f"""key bigint, {_ACCOUNT_SCHEMA}, begin_date timestamp_ntz, end_date timestamp_ntz,
    version int, most_recent string"""

SCHEMAS = {
    "employees": f"{_STAFF_SCHEMA}, run_date string",
    "employee_dim": f"""key bigint, {_STAFF_SCHEMA}, version int, begin_date string, end_date string,
        most_recent string""",
    "account_dim": _ACCOUNT_DIM_SCHEMA,
    "account_dim_backup": _ACCOUNT_DIM_SCHEMA,
    "account_stage": f"{_ACCOUNT_SCHEMA}, timestamp_test timestamp_ntz",
    "account_import": """acct_no string, family_name string, given_name string,
        annual_pay decimal(14,4), dependents bigint, town string, score double, remarks string""",
    "account_feed": f"""record_id bigint, {_ACCOUNT_SCHEMA}, timestamp_test timestamp_ntz, run_date string,
        received_at timestamp_ntz""",
    "account_profiles": """row_id bigint, account_number string, snapshot_date date, tier string,
        credit_limit bigint, paperless boolean, renews_on date, verified_at timestamp_ntz,
        card_token binary, channels array<string>, address struct<street:string,house:int>,
        settings array<struct<setting:string,choice:string>>, risk float""",
    "account_postings": """posting_id bigint, account_number string, posted_at timestamp_ntz,
        amount decimal(12,2)""",
    "load_specs": "spec_name string, spec string",
}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(_table_path(data_dir, table))


def stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table's files as a streaming DataFrame."""
    return stream_parquet(
        spark, _table_path(data_dir, table), StructType.fromDDL(SCHEMAS[table])
    )


def attach(database: Database, data_dir: str, table: str) -> DataFrame:
    """Register an input table as an external table if it does not exist yet, and return it."""
    if database.has(table):
        return database.read(table)
    return database.attach(
        table, _table_path(data_dir, table), StructType.fromDDL(SCHEMAS[table])
    )


def store(database: Database, data_dir: str, *tables: str) -> None:
    """Copy input tables into a database, skipping any that already exist."""
    for table in tables:
        if not database.has(table):
            database.write(table, read(database.spark, data_dir, table))


def prepare_warehouse(
    spark: SparkSession, data_dir: str, spec: LoadSpec, warehouse: Warehouse | None
) -> Warehouse:
    """Return the given warehouse, or a scratch one, with the spec's source and target tables registered."""
    warehouse = warehouse or Warehouse.scratch(spark)
    attach(warehouse.create_database(spec.source_database), data_dir, spec.source_table)
    target_database = warehouse.create_database(spec.target_database)
    # If backups exist, a missing live table means an interrupted job, which recovers it on restart.
    if not LiveTable(target_database, spec.target_table).backups():
        attach(target_database, data_dir, spec.target_table)
    return warehouse


def get_results_database(spark: SparkSession, warehouse: Warehouse | None) -> Database:
    """Return the database for job results, creating it if needed."""
    return (warehouse or Warehouse.scratch(spark)).create_database("warehouse")


def _table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"
