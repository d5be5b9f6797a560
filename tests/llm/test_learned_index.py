"""Test the learned index against brute-force nearest neighbour search."""

from math import inf, nan

import numpy as np
import pyarrow as pa

from dimhist.llm import queries
from dimhist.llm.graph_partitions import partition_graph, fit_router, build_knn_graph
from dimhist.llm.learned_index import build_index, measure_recall, search_index
from dimhist.llm.vectors import l2_normalize
from tests.llm.support import (
    VECTOR_SCHEMA,
    brute_force_top_k,
    make_clustered_vectors,
    embeddings,
)
from tests.support import assert_rows_equal, table


def recall(actual, expected):
    """Return the fraction of true neighbours retrieved with an exactly matching score."""
    return len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) / len(expected)


def test_job_reaches_90_percent_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = {
        row.vec_id: row.embedding
        for row in queries.read(spark, data_dir, "embeddings").collect()
    }
    expected = brute_force_top_k(vectors, [id_ for id_ in vectors if id_ % 20 == 0], 20)
    actual = queries.approximate_neighbours(spark, data_dir).collect()
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9


def test_finds_out_of_sample_clustered_vectors_with_few_probes(spark):
    vectors = make_clustered_vectors(0, 3000, spread=0.1)
    vectors_df = embeddings(spark, vectors)
    index = build_index(vectors_df, partitions=24, sample_rows=800, block_rows=60)
    query_df = vectors_df.where("vec_id % 7 = 0")
    assert sum(index.sizes.values()) == 3000
    assert np.searchsorted(measure_recall(index, query_df, 10), 0.95) < 6
    expected = brute_force_top_k(dict(enumerate(vectors)), range(0, 3000, 7), 10)
    assert recall(search_index(index, query_df, 10).collect(), expected) >= 0.9


def test_graph_partitions_are_balanced_with_low_edge_cut():
    neighbours = build_knn_graph(
        l2_normalize(make_clustered_vectors(1, 1200, clusters=30, spread=0.1))
    )
    partition_ids = partition_graph(neighbours, 6, seed=0)
    assert (
        190 <= np.bincount(partition_ids).min()
        and np.bincount(partition_ids).max() <= 210
    )
    assert (partition_ids[neighbours] != partition_ids[:, None]).mean() < 0.1


def test_router_balances_out_of_sample_vectors_across_partitions():
    vectors = np.random.default_rng(0).standard_normal((20_000, 48))
    router = fit_router(vectors[:4000], 40, seed=0)
    sizes = np.bincount(
        router.logits(pa.array(vectors[4000:].tolist())).argmax(axis=1), minlength=40
    )
    assert sizes.max() < 2 * sizes.min()


def test_handles_invalid_vectors_ties_and_fewer_than_k_rows(spark, as_if_large):
    valid = {0: [1.0, 0.0], 1: [0.3, 0.1], 2: [0.3, 0.1], 3: [-5.0, 2.0], 4: [0.0, 9.0]}
    invalid = [
        (5, None),
        (6, [0.0, 0.0]),
        (7, [nan, 1.0]),
        (8, [1.0, -inf]),
        (9, [None, 1.0]),
        (10, []),
    ]
    invalid += [(None, [1.0, 1.0])]
    rows = [
        (*row, "mine", None)
        for row in [*valid.items(), *invalid, (0, [1.0]), (3, [-5.0, 2.0])]
    ]
    vectors_df = table(spark, f"{VECTOR_SCHEMA}, cell string, vector int", rows)
    assert_rows_equal(
        search_index(build_index(vectors_df), vectors_df, 20, probes=1),
        brute_force_top_k(valid, valid, 20),
    )


def test_splits_heavily_duplicated_vector_and_breaks_ties_by_lowest_id(spark):
    vectors = [[0.1, 0.7, 0.3]] * 200
    vectors_df = embeddings(spark, vectors)
    actual = search_index(build_index(vectors_df, block_rows=50), vectors_df, 3)
    assert_rows_equal(
        actual, brute_force_top_k(dict(enumerate(vectors)), range(200), 3)
    )


def test_empty_index_or_query_set_returns_no_rows(spark):
    empty_df = embeddings(spark, [])
    non_empty_df = embeddings(spark, [[1.0, 2.0]])
    assert search_index(build_index(empty_df), non_empty_df, 3).count() == 0
    assert search_index(build_index(non_empty_df), empty_df, 3).count() == 0
