"""Exact aggregations over groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from dimhist.functions.columns import quoted
from dimhist.operators.dedupe import dedupe
from dimhist.operators.sequences import group_and_order, running_sum, total
from dimhist.sources.scratch import materialize


def sum_by(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Group by ``group_cols`` and sum all other columns."""
    return df.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in group_cols)
    )


def mode_by_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the most frequent combination of ``columns`` per key, breaking ties by the greatest value."""
    counts = df.groupBy(*keys, *columns).agg(expr("count(*) AS _votes"))
    return dedupe(counts, keys, ["_votes"]).drop("_votes")


def summarize_frequencies(
    frequencies: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Compute ``n_rows``, ``n_values``, ``mean`` and exact ``median`` per key from a frequency table.

    ``frequencies`` has one row per key and integer ``value_col``, with its row count in ``weight_col``.
    The median is derived from a cumulative count, because Spark's built-in ``median`` would hold all
    of a group's values in the memory of one task.
    """
    counts = frequencies.selectExpr(
        *map(quoted, keys),
        f"{quoted(value_col)} AS _value",
        f"{quoted(weight_col)} AS _rows",
        f"IF({quoted(value_col)} IS NULL, 0, {quoted(weight_col)}) AS _values",
    )
    ordered = group_and_order(materialize(counts), keys, ["_value"])
    ranked = ordered.scan(
        _rank=running_sum(col("_values")), _all=total(col("_values"))
    ).rows
    lower = "min(IF(2 * _rank >= _all, _value, NULL))"
    upper = "min(IF(2 * _rank > _all, _value, NULL))"
    return ranked.groupBy(*keys).agg(
        expr("sum(_rows) AS n_rows"),
        expr("sum(_values) AS n_values"),
        expr(
            "try_divide(double(sum(CAST(_value AS decimal(19)) * _values)), sum(_values)) AS mean"
        ),
        expr(f"(double({lower}) + {upper}) / 2 AS median"),
    )
