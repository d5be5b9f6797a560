"""Skew detection: find hot keys that have too many rows for one task.

Detection uses a sample of the key columns. The sample affects only how windows and joins are
partitioned, never their results.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, xxhash64

from dimhist.functions.columns import null_safe_hash, pack_struct
from dimhist.functions.compare import contains_map

# Session config key for the row count at which a key is considered hot.
HOT_GROUP_ROWS_CONF = "spark.dimhist.hotGroupRows"

_DEFAULT_HOT_GROUP_ROWS = 50_000
_SAMPLED_ROWS_PER_HOT_GROUP = 50
# Splits are assigned to tasks by hash, so several per task are needed to balance the load.
_SPLITS_PER_TASK = 4


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a table."""

    is_hot: Column  # True for rows with a hot key.
    pieces: int  # Number of splits to distribute those rows across.


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> HotKeys | None:
    """Return the hot keys of ``df``, or None if there are none. Null is treated as a regular key.

    Fewer than ``num_partitions`` keys (default: the session's shuffle partition count) can exceed an
    even share of the rows, so at most that many hashes are collected to the driver.
    """
    conf = df.sparkSession.conf
    num_partitions = num_partitions or int(conf.get("spark.sql.shuffle.partitions"))
    threshold = int(conf.get(HOT_GROUP_ROWS_CONF, str(_DEFAULT_HOT_GROUP_ROWS)))
    sample_threshold = min(threshold, _SAMPLED_ROWS_PER_HOT_GROUP)
    sample = df.select(*keys).sample(sample_threshold / threshold, seed=0)
    counts = (
        sample.groupBy(null_safe_hash(keys))
        .count()
        .where(f"count >= {sample_threshold}")
    )
    hot_key_counts = dict(counts.orderBy(desc("count")).limit(num_partitions).collect())
    if not hot_key_counts:
        return None
    num_tasks = min(
        num_partitions, 4 * sum(hot_key_counts.values()) // sample_threshold
    )
    return HotKeys(
        null_safe_hash(keys).isin(list(hot_key_counts)), _SPLITS_PER_TASK * num_tasks
    )


def row_hash(df: DataFrame) -> Column:
    """Hash the whole row to distinguish rows with the same key. Columns containing maps are skipped as unhashable."""
    return xxhash64(
        pack_struct(
            field.name for field in df.schema if not contains_map(field.dataType)
        )
    )
