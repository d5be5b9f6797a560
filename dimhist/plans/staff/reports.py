"""Lookups and summaries of the staff feed and dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, grouping, lit

from dimhist.functions.numbers import to_integer
from dimhist.layout import filter_open_rows
from dimhist.operators.summaries import summarize_frequencies
from dimhist.operators.views import (
    preview_dimension,
    cluster_by_natural_key,
    filter_by_values,
)
from dimhist.plans.staff import MEMBER_KEY
from dimhist.plans.tables import read

_POSITION_COLUMNS = [
    "last_name",
    "first_name",
    "pay_rate",
    "title_description",
    "home_organization",
]
_VERSION_COLUMNS = [
    "key",
    *_POSITION_COLUMNS,
    "version",
    "begin_date",
    "end_date",
    "most_recent",
]


def employee_history_browse(
    spark: SparkSession, data_dir: str, limit: int = 50
) -> DataFrame:
    """Return the first ``limit`` dimension rows, ordered by member and version."""
    return preview_dimension(
        read(spark, data_dir, "employee_dim").select(*_VERSION_COLUMNS),
        MEMBER_KEY,
        limit,
    )


def employee_history_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions clustered by member, avoiding the cost of a global sort."""
    return cluster_by_natural_key(
        read(spark, data_dir, "employee_dim").select(*_VERSION_COLUMNS), MEMBER_KEY
    )


def employee_lookup(
    spark: SparkSession,
    data_dir: str,
    first_name: str = "ORVELLA",
    last_name: str = "TASKWIND",
) -> DataFrame:
    """Return the raw feed rows that exactly match the given first and last name."""
    return filter_by_values(
        read(spark, data_dir, "employees"), first_name=first_name, last_name=last_name
    ).select(*_POSITION_COLUMNS)


def pay_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact median of current pay per pay type: by level, representation, both and overall."""
    pay_type, level, representation = group_columns = [
        "pay_rate_type",
        "organization_level",
        "type_of_representation",
    ]
    current_df = filter_open_rows(read(spark, data_dir, "employee_dim"))
    pay_df = current_df.select(*group_columns, to_integer(col("pay_rate")).alias("pay"))
    grain = lit(["both", "level", "representation", "total"])[
        2 * grouping(level) + grouping(representation)
    ]
    grouping_sets = [
        [pay_type, *columns, "pay"]
        for columns in ([level, representation], [level], [representation], [])
    ]
    frequencies_df = pay_df.groupingSets(grouping_sets, *group_columns, "pay").agg(
        grain.alias("grain"), expr("count(*) AS n")
    )
    summary_df = summarize_frequencies(
        frequencies_df, ["grain", *group_columns], "pay", "n"
    )
    return summary_df.withColumnsRenamed(
        {"n_values": "n_paid", "mean": "mean_pay", "median": "median_pay"}
    )
