"""Tests comparing the Voronoi top-k search with a brute-force search."""

from math import inf, nan

import numpy as np
import pytest

from dimhist.llm import queries, queries_sql
from dimhist.llm.vectors import count_rows_per_cell, filter_finite_vectors
from dimhist.llm.voronoi_search import replicate_candidates, search_top_k
from tests.llm.support import (
    VECTOR_SCHEMA,
    brute_force_top_k,
    make_clustered_vectors,
    embeddings,
)
from tests.support import assert_matches_sql, assert_rows_equal, table

VECTOR_DISTRIBUTIONS = {
    "clusters": make_clustered_vectors(0, 900),
    "plane with all lengths": np.random.default_rng(1).standard_normal((900, 2)),
    "few values with many ties": np.random.default_rng(2)
    .integers(-1, 2, (900, 3))
    .astype(float),
}


@pytest.mark.parametrize("shape", VECTOR_DISTRIBUTIONS)
def test_matches_brute_force_with_small_groups_and_blocks(spark, shape):
    vectors_df = embeddings(spark, VECTOR_DISTRIBUTIONS[shape])
    result_df = search_top_k(
        vectors_df.where("vec_id % 5 = 0"),
        vectors_df,
        4,
        group_queries=10,
        block_rows=200,
    )
    assert_rows_equal(
        result_df,
        brute_force_top_k(
            dict(enumerate(VECTOR_DISTRIBUTIONS[shape])), range(0, 900, 5), 4
        ),
    )


def test_clustered_vectors_are_replicated_to_few_groups(spark):
    vectors_df = filter_finite_vectors(
        embeddings(spark, VECTOR_DISTRIBUTIONS["clusters"]), "vec_id", "embedding"
    )
    assignments = replicate_candidates(
        vectors_df.where("vec_id % 5 = 0"),
        vectors_df,
        4,
        max_pivots=30,
        group_queries=10,
    )
    assert assignments.rows.count() < 0.35 * 900 * len(
        count_rows_per_cell(assignments.queries)
    )


def test_handles_invalid_vectors_and_fewer_than_k_rows(spark, as_if_large):
    valid = [
        (0, [1.0, -0.001]),
        (1, [0.001, 0.0]),
        (2, [0.5]),
        (2, [0.5]),
        (3, []),
        (4, [-3e6, 1.0]),
        (5, [1e6, 0.3]),
    ]
    invalid = [
        (6, None),
        (7, [nan, 1.0]),
        (8, [1.0, inf]),
        (9, [None, 1.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = table(
        spark,
        f"{VECTOR_SCHEMA}, pivot string, score int",
        [(*row, "mine", None) for row in valid + invalid],
    )
    quantized = {
        0: [256, -1],
        1: [0, 0],
        2: [128, 0],
        3: [0, 0],
        4: [-768_000_000, 256],
        5: [256_000_000, 76],
    }
    assert_rows_equal(
        search_top_k(vectors_df, vectors_df, 9, scale=256),
        brute_force_top_k(quantized, quantized, 9),
    )


def test_rejects_scores_that_overflow_64_bits(spark):
    vectors_df = embeddings(spark, [[1e12], [1e12]])
    with pytest.raises(ValueError, match="64 bits"):
        search_top_k(vectors_df, vectors_df, 1, scale=256)


def test_returns_no_rows_when_either_input_is_empty(spark):
    empty_df = embeddings(spark, [])
    non_empty_df = embeddings(spark, [[1.0, 2.0]])
    assert search_top_k(non_empty_df, empty_df, 3).count() == 0
    assert search_top_k(empty_df, non_empty_df, 3, scale=256).count() == 0


def test_exact_neighbours_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    assert_matches_sql(
        queries.exact_neighbours(spark, data_dir),
        data_dir,
        queries_sql.TOP_K_INNER_PRODUCTS_SQL,
    )
