"""Migrate the column types of a dimension or feed. Migrations do not require a shuffle."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from dimhist.functions.numbers import integer_cast_status


def migrate(
    df: DataFrame,
    output_cols: Sequence[str],
    converters: Mapping[str, Callable[[Column], Column]],
    derived_cols: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Apply ``converters``, add ``derived_cols`` and select ``output_cols`` in the given order."""
    column_exprs = {
        name: convert(col(name)) for name, convert in converters.items()
    } | dict(derived_cols or {})
    return df.withColumns(column_exprs).select(*output_cols)


def profile_integer_cast(
    df: DataFrame, column: str, group_cols: Sequence[str]
) -> DataFrame:
    """Profile the result of casting a string column to integers, per group and ``outcome``.

    ``n_rows`` is the row count, ``n_values`` the distinct value count, and ``example`` the minimum value.
    """
    value_counts = df.groupBy(*group_cols, column).count()
    return value_counts.groupBy(
        *group_cols, integer_cast_status(col(column)).alias("outcome")
    ).agg(
        F.sum("count").alias("n_rows"),
        count(column).alias("n_values"),
        F.min(column).alias("example"),
    )
