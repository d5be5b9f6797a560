"""Test hierarchical hash sharding: weighted distribution, rebalancing and slot assignment."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from dimhist.llm import queries
from dimhist.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_tree,
    shard_for_key,
    write_shards,
)
from tests.llm.support import TEXT_SCHEMA, documents
from tests.support import assert_rows_equal, settings, table


def count_shard_moves(spark, old_tree, new_tree, num_rows=40_000):
    assignments = spark.range(num_rows).select(
        shard_for_key(col("id"), old_tree).alias("a"),
        shard_for_key(col("id"), new_tree).alias("b"),
    )
    return {
        (a, b): count for a, b, count in assignments.groupBy("a", "b").count().collect()
    }


def assert_contiguous_slots(rows):
    sizes = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (s, n) for s in sorted(sizes) for n in range(sizes[s])
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = [
        Shard("east", "a", 7, 1),
        Shard("west", "a", 3, 4),
        Shard("east", "b", 5, 3),
        Shard("east", "b", 9, 0),
    ]
    fractions = {
        shard: count / 40_000
        for (shard, _), count in count_shard_moves(spark, tree, tree[::-1]).items()
    }
    assert fractions == pytest.approx({7: 1 / 8, 3: 4 / 8, 5: 3 / 8}, abs=0.01)


def test_adding_shard_in_new_region_moves_rows_only_to_that_shard(spark):
    moves = {
        pair: count
        for pair, count in count_shard_moves(
            spark, build_uniform_tree(16), build_uniform_tree(17)
        ).items()
        if len(set(pair)) > 1
    }
    assert {target for _, target in moves} == {16}
    assert sum(moves.values()) == pytest.approx(40_000 / 17, rel=0.1)


def test_reweighting_within_rack_moves_rows_only_within_that_rack(spark):
    tree = build_uniform_tree(16)
    reweighted_tree = [
        shard._replace(weight={4: 0.5, 5: 1.5}.get(shard.number, 1.0)) for shard in tree
    ]
    moves = [
        pair
        for pair in count_shard_moves(spark, tree, reweighted_tree)
        if len(set(pair)) > 1
    ]
    assert moves and all(
        set(pair) <= {4, 5, 6, 7} and (pair[0] == 4 or pair[1] == 5) for pair in moves
    )


def test_slots_do_not_depend_on_partitioning(spark):
    docs = spark.range(3000).toDF("doc_id")
    baseline = assign_shards(docs, build_uniform_tree(3)).collect()
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert_rows_equal(
            assign_shards(docs.repartition(5), build_uniform_tree(3)), baseline
        )
    assert_contiguous_slots(baseline)


def test_slot_assignment_spreads_skewed_key_across_tasks(spark, as_if_large):
    docs = spark.range(3000).selectExpr("IF(id % 10 = 0, id, NULL) AS doc_id")
    assignments = (
        assign_shards(docs, build_uniform_tree(4))
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert max(Counter(row.task for row in assignments).values()) < 0.6 * 3000
    assert len({row.shard for row in assignments if row.doc_id is None}) == 1
    assert_contiguous_slots(assignments)


def test_handles_edge_case_rows_and_column_name_collisions(spark, as_if_large):
    rows = [(None, None), (None, ""), (1, "x" * 2_000_000), *[(2, "same")] * 30]
    docs = table(
        spark,
        f"{TEXT_SCHEMA}, shard string, draw int, key int",
        [(*row, "old", 1, None) for row in rows],
    )
    sharded_df = assign_shards(docs, build_uniform_tree(16))
    assert sharded_df.columns == ["doc_id", "text", "shard", "draw", "key", "slot"]
    assert_rows_equal(
        sharded_df.select("doc_id", "text", "draw", "key"),
        [(*row, 1, None) for row in rows],
    )
    assert sharded_df.select("doc_id", "shard").distinct().count() == 3
    assert_contiguous_slots(sharded_df.collect())
    assert assign_shards(documents(spark, []), build_uniform_tree(16)).count() == 0


@pytest.mark.parametrize(
    "tree", [[], [Shard("a", "a", 0, 0)], [Shard("a", "a", 0), Shard("b", "b", 0)]]
)
def test_rejects_invalid_trees(spark, tree):
    with pytest.raises(ValueError):
        shard_for_key(lit(1), tree)


def test_shards_round_trip_through_parquet(spark, tmp_path):
    docs = documents(spark, list("abcdefghij"))
    path = tmp_path / "shards"
    write_shards(docs, build_uniform_tree(2), str(path))
    assert sorted(shard_dir.name for shard_dir in path.glob("shard=*")) == [
        "shard=0",
        "shard=1",
    ]
    assert_rows_equal(
        spark.read.parquet(str(path)).select(*docs.columns, "shard", "slot"),
        assign_shards(docs, build_uniform_tree(2)),
    )


def test_writes_few_files_per_shard_in_slot_order(spark, as_if_large, tmp_path):
    path = tmp_path / "shards"
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    write_shards(
        spark.range(3000).selectExpr("IF(id % 2 = 0, id, NULL) AS doc_id"),
        build_uniform_tree(8),
        str(path),
    )
    shard_files = [
        sorted(shard_dir.glob("*.parquet")) for shard_dir in path.glob("shard=*")
    ]
    assert len(shard_files) == 8 < sum(map(len, shard_files)) < 8 + num_partitions
    for files in shard_files:
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


def test_job_returns_metadata_and_shard_for_every_document(spark, medium_dir):
    texts = {
        row.doc_id: row.text.encode()
        for row in queries.read(spark, medium_dir, "documents").collect()
    }
    rows = queries.shard_assignments(spark, medium_dir).collect()
    expected_metadata = [
        (id_, len(text) + 1, zlib.crc32(text), "key") for id_, text in texts.items()
    ]
    assert_rows_equal([row[:4] for row in rows], expected_metadata)
    assert {row.shard for row in rows} == set(range(16))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {16}
    assert_contiguous_slots(rows)
