"""Deterministic deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, xxhash64
from pyspark.sql.types import StructType

from dimhist.functions.columns import pack_struct, quoted
from dimhist.functions.compare import to_comparable, contains_map
from dimhist.operators.sizing import (
    repartition_by_keys,
    split_by_hot_keys,
    estimate_task_count,
)


def dedupe(
    df: DataFrame,
    keys: Sequence[str],
    rank_by: Sequence[str] = (),
    *,
    deal_by: Sequence[str] = (),
) -> DataFrame:
    """Keep the highest-ranked row per key, comparing ``rank_by`` and then the remaining columns in order.

    Nulls are valid keys and rank lowest. The result depends only on the values, so it is stable
    across reruns and task retries. Map-side partial aggregation means that even a heavily skewed
    key shuffles only one row per task.

    Partial aggregation sorts each task's entire input, which is wasteful when most keys are unique. In that
    case, if the input is cheap to rescan, pass some or all of the keys as ``deal_by``. Only hot keys are then
    pre-aggregated, and all rows are repartitioned by those columns and sorted in partitions of bounded size.
    """
    if deal_by and (n_tasks := estimate_task_count(df)):
        regular_df, hot_df = split_by_hot_keys(df, deal_by, n_tasks)
        df = repartition_by_keys(
            regular_df.unionByName(_greatest(hot_df, keys, rank_by, keys)),
            deal_by,
            n_tasks,
        )
    return _greatest(df, keys, rank_by, deal_by or keys)


def _greatest(
    df: DataFrame, keys: Sequence[str], rank_by: Sequence[str], hash_cols: Sequence[str]
) -> DataFrame:
    rank_cols = [
        name for name in dict.fromkeys([*rank_by, *df.columns]) if name not in keys
    ]
    if not rank_cols:
        return df.distinct()
    row = pack_struct(rank_cols)
    row_type = StructType([df.schema[name] for name in rank_cols])
    max_row = (
        max_by(row, to_comparable(row, row_type))
        if contains_map(row_type)
        else F.max(row)
    )
    output_cols = [
        quoted(name) if name in keys else f"_best.{quoted(name)}" for name in df.columns
    ]
    # The aggregation sorts by its grouping keys, and a leading hash resolves most comparisons in one step.
    return (
        df.groupBy(xxhash64(pack_struct(hash_cols)), *keys)
        .agg(max_row.alias("_best"))
        .selectExpr(*output_cols)
    )
