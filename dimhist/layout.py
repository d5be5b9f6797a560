"""SCD Type 2 control columns shared by all dimensions.

A dimension holds one row per version of a member. ``key`` is the surrogate key of the version. The
version is valid from ``begin_date`` (inclusive) to ``end_date`` (exclusive), and is *open* while
``end_date`` is null. ``version`` numbers a member's versions from 1. ``most_recent`` is a ``'Y'`` or
``'N'`` flag maintained for reporting; no job relies on it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull, lit

VALIDITY_COLUMNS = ("begin_date", "end_date", "version", "most_recent")
CONTROL_COLUMNS = ("key", *VALIDITY_COLUMNS)

# Sort order of a member's versions. Stored version numbers can restart and repeat, so they are not used.
HISTORY_ORDER = ("begin_date", "key")


def is_open() -> Column:
    """Return a predicate that is true for open rows (null ``end_date``)."""
    return isnull("end_date")


def filter_open_rows(dimension_df: DataFrame) -> DataFrame:
    """Return the open versions, which the next load can modify."""
    return dimension_df.where("end_date IS NULL")


def filter_closed_rows(dimension_df: DataFrame) -> DataFrame:
    """Return the closed versions, which loads never modify."""
    return dimension_df.where("end_date IS NOT NULL")


def expected_most_recent_flag() -> Column:
    """Derive the expected ``most_recent`` value from ``end_date``."""
    return expr("IF(end_date IS NULL, 'Y', 'N')")


def as_first_versions(members_df: DataFrame, begin_date: Column) -> DataFrame:
    """Add the validity columns for an open version 1; ``end_date`` has the same type as ``begin_date``."""
    dated_df = members_df.withColumn("begin_date", begin_date)
    null_end_date = lit(None).cast(dated_df.schema["begin_date"].dataType)
    return dated_df.withColumns(
        {"end_date": null_end_date, "version": lit(1), "most_recent": lit("Y")}
    )
