"""Sharding over a weighted hierarchy of regions, racks and shards, based on CRUSH (Weil et al., 2006).

Each level uses weighted rendezvous hashing: every child is scored by hashing the row key with the
child's name and scaling by its weight, and the highest score wins. Scores are independent, so when
weights change, a row moves only into or out of a subtree whose weight changed. Placement uses only
column expressions and needs no assignment table.
"""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from dimhist.llm.frames import (
    pack_input_columns,
    quoted_col,
    nested_literal,
    add_exclusive_prefix_sum,
    unpack_input_columns,
)

_TREE_DEPTH = 3
_CHILDREN_TYPE = "array<array<struct<name: string, weight: double, node: int>>>"


class Shard(NamedTuple):
    """A leaf of the tree. The weight of a rack or region is the sum of its shard weights."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def build_uniform_tree(
    num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards, numbered from 0, filling racks and regions in order.

    If the last region is full, adding a shard creates a new region and rows move only to that shard.
    Otherwise its region gains weight, so rows also move to the other shards in that region.
    """
    racks = (number // shards_per_rack for number in range(num_shards))
    return [
        Shard(f"region-{rack // racks_per_region}", f"rack-{rack}", number)
        for number, rack in enumerate(racks)
    ]


def shard_for_key(key: Column, tree: Sequence[Shard], seed: int = 0) -> Column:
    """Return the shard number for a key. Null is treated like any other key."""
    active_shards = [shard for shard in tree if shard.weight > 0]
    if (
        not active_shards
        or len({shard.number for shard in tree}) < len(tree)
        or any(shard.weight < 0 for shard in tree)
    ):
        raise ValueError(
            "a tree needs distinct shard numbers, no negative weights and one positive weight"
        )

    def score_child(child: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(lit(seed), key, child["name"]), 12) + 0.5
        ) / 2.0**52
        return struct(
            (log(uniform) / child["weight"]).alias("length"),
            child["node"].alias("node"),
        )

    node, paths = lit(0), [()]
    for depth in range(1, _TREE_DEPTH + 1):
        weights, children = defaultdict(float), defaultdict(list)
        for shard in active_shards:
            weights[shard[:depth]] += shard.weight
        for index, (path, weight) in enumerate(weights.items()):
            node_id = path[-1] if depth == _TREE_DEPTH else index
            children[path[:-1]].append(
                {"name": "/".join(map(str, path)), "weight": weight, "node": node_id}
            )
        candidates = nested_literal([children[path] for path in paths], _CHILDREN_TYPE)[
            node
        ]
        node, paths = array_max(transform(candidates, score_child))["node"], list(
            weights
        )
    return node


def assign_shards(
    df: DataFrame, tree: Sequence[Shard], *, key_column: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add ``shard`` and ``slot``, a gapless zero-based position within the shard, ordered by seeded key hash.

    The shard depends only on the key. Slot order is unspecified among rows with the same key, including
    null. Existing ``shard`` and ``slot`` columns are replaced, and empty input gives empty output.
    """
    key = quoted_col(key_column)
    sharded = pack_input_columns(
        df, key=key, shard=shard_for_key(key, tree, seed), draw=xxhash64(lit(seed), key)
    )
    with_slots = add_exclusive_prefix_sum(
        sharded, "shard", "draw", ["key"], lit(1), "slot"
    )
    return unpack_input_columns(
        with_slots, {"shard": col("shard"), "slot": col("slot")}
    )


def write_shards(
    df: DataFrame,
    tree: Sequence[Shard],
    path: str,
    *,
    key_column: str = "doc_id",
    seed: int = 0,
) -> None:
    """Write the rows as Parquet to the new directory ``path``, with one ``shard=N`` partition per shard.

    Reading a shard's files in filename order gives its rows in slot order. Each task writes one
    contiguous range of slots, so the file count is less than the number of tasks plus shards.
    """
    sharded = assign_shards(df, tree, key_column=key_column, seed=seed)
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
