"""Pre-load validation for data quality problems that would corrupt a load.

====================  ======================================================================
problem               meaning
====================  ======================================================================
``null_key``          staged rows have a null in the natural key
``repeated_key``      the member is staged more than once
``several_open``      the member has more than one open row
``begins_after_run``  an open row begins after the run date; closing it inverts its interval
====================  ======================================================================
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from dimhist.functions.columns import all_not_null, concat_matching_labels
from dimhist.functions.dates import moment
from dimhist.layout import filter_open_rows
from dimhist.operators.joins import split_by_match
from dimhist.operators.reconcile import count_rows_per_table
from dimhist.operators.staging import cast_natural_key
from dimhist.sources.scratch import materialize
from dimhist.spec import DimensionSpec

PROBLEMS = ("null_key", "repeated_key", "several_open", "begins_after_run")


def find_problems(
    dimension: DataFrame, source: DataFrame, spec: DimensionSpec, as_of: date
) -> DataFrame:
    """Count affected rows as ``n_rows`` per member and ``problem``. The result is empty for valid inputs."""
    problem_counts = _count_rows_per_problem(dimension, source, spec, as_of)
    return problem_counts.unpivot(spec.keys, list(PROBLEMS), "problem", "n_rows").where(
        "n_rows > 0"
    )


def quarantine_invalid_members(
    dimension: DataFrame, source: DataFrame, spec: DimensionSpec, as_of: date
) -> tuple[DataFrame, DataFrame]:
    """Split ``source`` by member into valid rows and quarantined rows with a ``reason`` column.

    Exact duplicate rows are harmless, so they do not make a member invalid.
    """
    deduplicated = count_rows_per_table(source=source).drop("n_source")
    problem_counts = _count_rows_per_problem(dimension, deduplicated, spec, as_of)
    reason = concat_matching_labels({problem: col(problem) > 0 for problem in PROBLEMS})
    key_aliases = [f"_member_{index}" for index in range(len(spec.keys))]
    invalid_members = (
        problem_counts.select(*spec.keys, reason)
        .toDF(*key_aliases, "_reason")
        .where("_reason != ''")
    )
    keyed_source = source.withColumns(
        dict(zip(key_aliases, cast_natural_key(spec, dimension.schema)))
    )
    quarantined, valid = split_by_match(
        keyed_source, materialize(invalid_members), key_aliases
    )
    return valid.drop(*key_aliases), quarantined.drop(*key_aliases).withColumnRenamed(
        "_reason", "reason"
    )


def _count_rows_per_problem(
    dimension: DataFrame, source: DataFrame, spec: DimensionSpec, as_of: date
) -> DataFrame:
    """Return one row per member with a count for each problem, using one aggregation over both tables."""
    spec.check_source(source.schema)
    spec.check_dimension(dimension.schema)
    begins_after_run = col("begin_date") > moment(as_of)
    staged = source.select(
        *cast_natural_key(spec, dimension.schema), lit(True).alias("_staged")
    )
    open_rows = filter_open_rows(dimension).select(
        *spec.keys, lit(False).alias("_staged"), begins_after_run.alias("_late")
    )
    member_counts = (
        staged.unionByName(open_rows, allowMissingColumns=True)
        .groupBy(*spec.keys)
        .agg(
            expr("count_if(_staged) AS _staged"),
            expr("count_if(NOT _staged) AS _open"),
            expr("count_if(_late) AS begins_after_run"),
        )
    )
    return member_counts.select(
        *spec.keys,
        when(all_not_null(spec.keys), 0).otherwise(col("_staged")).alias("null_key"),
        expr("IF(_staged > 1, _staged, 0) AS repeated_key"),
        expr("IF(_open > 1, _open, 0) AS several_open"),
        "begins_after_run",
    )
