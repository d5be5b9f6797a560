"""Test helpers for building small DataFrames and comparing results."""

from collections import Counter
from contextlib import contextmanager
from itertools import count, takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dimhist.operators.periods import SHORT_HISTORY_ROWS_CONF
from dimhist.operators.skew import HOT_GROUP_ROWS_CONF
from dimhist.sources.catalog import Database
from dimhist.spec import DimensionSpec

# Low thresholds, so that groups of a few rows take the code paths meant for groups of millions.
HOT_GROUP_CONF = {HOT_GROUP_ROWS_CONF: "6", SHORT_HISTORY_ROWS_CONF: "4"}

# A small dimension with one SCD Type 2, one Type 1 and one untracked attribute.
CONTROL_SCHEMA = (
    "begin_date timestamp_ntz, end_date timestamp_ntz, version int, most_recent string"
)
SOURCE_SCHEMA = "id string, city string, score double, note string"
DIMENSION_SCHEMA = f"key bigint, {SOURCE_SCHEMA}, {CONTROL_SCHEMA}"
SPEC = DimensionSpec.of(["id"], type2=["city"], type1=["score"], untracked=["note"])

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def table(spark, ddl, rows):
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def to_multiset(rows):
    """Convert a DataFrame or an iterable of rows to a multiset in which NaN equals NaN."""
    return Counter(
        _to_hashable(row)
        for row in (rows.collect() if hasattr(rows, "collect") else rows)
    )


def assert_rows_equal(actual, expected):
    """Assert that two DataFrames or lists have the same rows, counting duplicates and ignoring order."""
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} unexpected, such as {unexpected[:3]}; {len(missing)} missing, such as {missing[:3]}"


def sql_result(data_dir, sql):
    """Run a DuckDB query on the input tables and return its (column name, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        result = connection.sql(sql)
        types = [str(dtype).lower() for dtype in result.types]
        return (
            list(
                zip(
                    result.columns,
                    (_SPARK_TYPE_NAMES.get(dtype, dtype) for dtype in types),
                )
            ),
            result.fetchall(),
        )


def sql_rows(data_dir, sql):
    """Run a DuckDB query on the input tables and return its rows."""
    return sql_result(data_dir, sql)[1]


def assert_matches_sql(df, data_dir, sql):
    """Assert that a DataFrame has the same columns, types and rows as the reference SQL result."""
    expected_dtypes, expected_rows = sql_result(data_dir, sql)
    assert df.dtypes == expected_dtypes
    assert_rows_equal(df, expected_rows)


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def plans_run(spark):
    """Capture the physical plans of all queries executed inside the ``with`` block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def iter_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return (executions.apply(index) for index in reversed(range(executions.size())))

    baseline_id = next((execution.executionId() for execution in iter_executions()), -1)
    yield plans
    for execution in takewhile(
        lambda execution: execution.executionId() > baseline_id, iter_executions()
    ):
        plans.append(execution.physicalPlanDescription())


class Stopped(Exception):
    """Raised to simulate the job being killed."""


def run_with_injected_failure(fail_at_step, job, *args, **kwargs):
    """Run a job, failing before table mutation ``fail_at_step`` (zero-based). Return whether the failure fired."""
    step_counter = count()

    def inject_failure(method):
        def wrapper(*method_args, **method_kwargs):
            if next(step_counter) == fail_at_step:
                raise Stopped
            return method(*method_args, **method_kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("write", "rename", "drop", "set_properties"):
            patch.setattr(Database, name, inject_failure(getattr(Database, name)))
        try:
            job(*args, **kwargs)
        except Stopped:
            return True
    return False


@contextmanager
def settings(spark, values):
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _to_hashable(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    if isinstance(value, dict):
        return frozenset((key, _to_hashable(item)) for key, item in value.items())
    if isinstance(value, bytearray):
        return bytes(value)
    return "NaN" if value != value else value
