"""Assign consecutive, deterministic row numbers and surrogate keys in parallel."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from dimhist.operators.sizing import estimate_task_count
from dimhist.sources.scratch import discard, materialize

# monotonically_increasing_id() stores the row position in this many low bits and the partition ID above them.
_POSITION_BITS = 33


def get_max_surrogate_key(dimension: DataFrame) -> int:
    """Return the maximum surrogate key across open and closed rows, or 0 if there is none."""
    return dimension.selectExpr("coalesce(max(key), 0)").first()[0]


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    after: int = 0,
    *,
    stored: bool = False,
) -> DataFrame:
    """Set ``output_col`` to ``after + 1``, ``after + 2``, ... in ascending order of ``order_by``.

    Equivalent to a global ``row_number()``, without moving all rows to a single partition.
    The task count scales with the input to keep task size bounded. This requires a count and a sample,
    so the input is materialized first, unless ``stored`` indicates that it is cheap to re-read.
    """
    source = df if stored else materialize(df)
    num_tasks = estimate_task_count(source)
    partitioned = (
        source.repartitionByRange(num_tasks, *order_by)
        if num_tasks
        else source.repartitionByRange(*order_by)
    )
    numbered = number_sorted(
        partitioned.sortWithinPartitions(*order_by), output_col, after
    )
    if not stored:
        discard(source)
    return numbered


def number_sorted(df: DataFrame, output_col: str, after: int = 0) -> DataFrame:
    """Number rows in their existing order: by partition, then by position within the partition.

    Each task counts its own rows, and only one count per partition is collected. The rows are
    materialized first, because range boundaries come from a sample and could differ between reads.
    """
    return densify_row_ids(
        materialize(df.withColumn("_place", monotonically_increasing_id())),
        output_col,
        after,
    )


def densify_row_ids(df: DataFrame, output_col: str, after: int = 0) -> DataFrame:
    """Convert ``_place``, a ``monotonically_increasing_id`` that must be stable across reads, to consecutive numbers."""
    partition_id_sql = f"int(shiftright(_place, {_POSITION_BITS}))"
    partition_sizes = dict(df.groupBy(expr(partition_id_sql)).count().collect())
    ordered_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    offsets_sql = ", ".join(
        f"{offset}L" for offset in accumulate(ordered_sizes, initial=after + 1)
    )
    position_sql = f"(_place & {(1 << _POSITION_BITS) - 1}L)"
    return df.withColumn(
        output_col, expr(f"array({offsets_sql})[{partition_id_sql}] + {position_sql}")
    ).drop("_place")


def assign_surrogate_keys(
    df: DataFrame, order_by: Sequence[str], after: int = 0, *, stored: bool = False
) -> DataFrame:
    """Assign consecutive surrogate keys starting at ``after + 1``, as the first column.

    An existing ``key`` column keeps its type, and overflow raises an error; a new one is a bigint.
    See ``number_rows`` for ``stored``.
    """
    key_type = dict(df.dtypes).get("key", "bigint")
    without_key = df.drop("key")
    numbered = number_rows(without_key, order_by, "key", after, stored=stored)
    overflow_error_sql = (
        f"raise_error('surrogate keys no longer fit the type {key_type}')"
    )
    key_sql = (
        "key"
        if key_type == "bigint"
        else f"coalesce(try_cast(key AS {key_type}), {overflow_error_sql})"
    )
    return numbered.select(expr(f"{key_sql} AS key"), *without_key.columns)


def fill_missing_surrogate_keys(
    df: DataFrame, order_by: Sequence[str], after: int
) -> DataFrame:
    """Assign surrogate keys to rows with a null ``key``; only those rows are shuffled."""
    df = materialize(df)
    new_rows = assign_surrogate_keys(
        df.where("key IS NULL"), order_by, after, stored=True
    )
    return df.where("key IS NOT NULL").unionByName(new_rows)
