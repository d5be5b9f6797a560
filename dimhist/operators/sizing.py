"""Partition sizing that bounds the rows per task in sorts and aggregations.

By default, a task takes a whole file split or a fixed share of a shuffle, and Parquet strings expand about
20x in memory. These helpers scale the task count with the row count instead. They never affect results.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

from dimhist.operators.skew import find_hot_keys

# Session config key for the target number of rows per task.
TASK_ROWS_CONF = "spark.dimhist.taskRows"

_DEFAULT_TASK_ROWS = 500_000


def estimate_task_count(df: DataFrame, copies: int = 1) -> int | None:
    """Return the number of tasks needed for ``copies`` copies of ``df``, or None if one suffices. Triggers a count."""
    spark = df.sparkSession
    num_tasks = ceil(
        copies
        * df.count()
        / int(spark.conf.get(TASK_ROWS_CONF, str(_DEFAULT_TASK_ROWS)))
    )
    return (
        max(num_tasks, spark.sparkContext.defaultParallelism) if num_tasks > 1 else None
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], num_tasks: int | None
) -> DataFrame:
    """Hash-partition by ``keys`` if ``num_tasks`` is set, so aggregations and windows on them need no shuffle."""
    return df.repartition(num_tasks, *keys) if num_tasks else df


def split_by_hot_keys(
    df: DataFrame, keys: Sequence[str], num_tasks: int | None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that can be hash-partitioned across ``num_tasks`` tasks and rows with hot keys."""
    if hot_keys := find_hot_keys(df, keys, num_tasks):
        return df.where(~hot_keys.is_hot), df.where(hot_keys.is_hot)
    return df, df.limit(0)
