"""Approximate nearest neighbour search by inner product, using learned partitions (Dong et al., 2020).

The kNN graph of a bounded sample is split into balanced partitions, and a small classifier is trained
on them. It assigns every row to a partition and routes each query to its most probable partitions,
whose rows are reranked exactly. The number of probes is calibrated against brute-force search.

Rows are excluded if the id is null, or the vector is null, zero or has a null or non-finite component.
Rows are deduplicated by id, keeping the greatest vector. Other columns are ignored.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil, inf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, explode, expr, get, lit

from dimhist.llm.arrays import to_list_array, counts_to_offsets
from dimhist.llm.frames import bounded_sample, nested_literal
from dimhist.llm.graph_partitions import PartitionRouter, fit_router
from dimhist.llm.vectors import (
    count_rows_per_cell,
    filter_finite_vectors,
    to_matrix,
    deduplicate_vectors,
    rank_top_k,
    search_cells,
)
from dimhist.sources.scratch import materialize

# Minimum sample size needed to learn a partition, which bounds the number of partitions.
_SAMPLED_ROWS_PER_PARTITION = 32


@dataclass(frozen=True)
class LearnedIndex:
    """All valid rows, materialized with their partition id in ``cell``, and the router that assigned them."""

    rows: DataFrame
    sizes: dict[int, int]
    router: PartitionRouter
    block_rows: int  # Approximate number of queries, and of indexed rows, that a task holds in memory.


def build_index(
    vectors_df: DataFrame,
    *,
    partitions: int | None = None,
    sample_rows: int = 8192,
    block_rows: int = 4096,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> LearnedIndex:
    """Train on up to ``sample_rows`` rows and index all ``n`` valid rows. ``partitions`` defaults to ``sqrt(n) / 2``."""
    valid_df = _filter_valid_vectors(vectors_df, id_column, vector_column)
    row_count, dim = valid_df.selectExpr(
        "count(*)", "nvl(max(size(vector)), 1)"
    ).first()
    sample = to_matrix(
        bounded_sample(valid_df, ["vec_id"], sample_rows, seed).toArrow()["vector"], dim
    )
    max_partitions = sample_rows // _SAMPLED_ROWS_PER_PARTITION
    router = fit_router(
        sample, partitions or min(ceil(sqrt(row_count) / 2), max_partitions), seed
    )

    @arrow_udf("int")
    def assign_partition(batch: pa.Array) -> pa.Array:
        return pa.array(router.logits(batch).argmax(axis=1), pa.int32())

    indexed_df = materialize(
        deduplicate_vectors(valid_df).withColumn("cell", assign_partition("vector"))
    )
    return LearnedIndex(indexed_df, count_rows_per_cell(indexed_df), router, block_rows)


def measure_recall(
    index: LearnedIndex,
    queries_df: DataFrame,
    k: int,
    *,
    sample_queries: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> np.ndarray:
    """Return recall at 1, 2, ... probes for up to ``sample_queries`` queries, against brute-force search of all rows."""
    valid_df = deduplicate_vectors(
        _filter_valid_vectors(queries_df, id_column, vector_column)
    )
    sample_df = materialize(
        bounded_sample(valid_df, ["vec_id"], sample_queries, seed=1)
    )
    all_probes_df = sample_df.withColumn(
        "cell", explode(nested_literal(list(index.sizes), "array<int>"))
    )
    exact_df = search_cells(
        all_probes_df.withColumn("floor", lit(-inf)),
        index.rows,
        index.sizes,
        k,
        index.block_rows,
    )
    ground_truth = rank_top_k(exact_df, k).toArrow()
    query_table = sample_df.toArrow().sort_by("vec_id")
    if not len(ground_truth):
        return np.ones(1)
    probe_ranks = np.argsort(index.router.preferences(query_table["vector"]), axis=1)
    query_indices = np.searchsorted(
        query_table["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    return np.cumsum(
        np.bincount(probe_ranks[query_indices, ground_truth["cell"].to_numpy()])
    ) / len(ground_truth)


def search_index(
    index: LearnedIndex,
    queries_df: DataFrame,
    k: int,
    *,
    recall: float = 0.95,
    probes: int | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's ``k`` approximate nearest neighbours.

    Self-matches are excluded. ``score`` is the double-precision inner product, and ties go to the
    smaller id. ``probes`` defaults to the smallest number that reaches ``recall`` in ``measure_recall``.
    Extra partitions are probed until they cover ``k`` other rows. The result is empty if either input is.
    """
    if probes is None:
        recall_curve = measure_recall(
            index, queries_df, k, id_column=id_column, vector_column=vector_column
        )
        probes = int(np.searchsorted(recall_curve, recall)) + 1
    router = index.router
    sizes = np.array([index.sizes.get(cell, 0) for cell in range(len(router.biases))])

    def route_queries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = router.preferences(batch["vector"]).astype(np.int32)
            cell_sizes = sizes[cells]
            probe_mask = (cell_sizes > 0) & (
                (np.arange(len(sizes)) < probes)
                | (cell_sizes.cumsum(axis=1) - cell_sizes <= k)
            )
            yield batch.append_column(
                "cells",
                to_list_array(
                    cells[probe_mask], counts_to_offsets(probe_mask.sum(axis=1))
                ),
            )

    valid_df = deduplicate_vectors(
        _filter_valid_vectors(queries_df, id_column, vector_column)
    )
    routed_df = materialize(
        valid_df.mapInArrow(
            route_queries, "vec_id long, vector array<double>, cells array<int>"
        )
    )

    # Search the most probable partition first, then use its k-th score as a lower bound to prune the others.
    first_probe_df = routed_df.withColumns(
        {"cell": get("cells", 0), "floor": lit(-inf)}
    ).where("cell IS NOT NULL")
    first_matches_df = materialize(
        rank_top_k(
            search_cells(first_probe_df, index.rows, index.sizes, k, index.block_rows),
            k,
        )
    )
    lower_bounds_df = first_matches_df.where(col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    bounded_df = routed_df.join(lower_bounds_df, "vec_id", "left").withColumn(
        "floor", coalesce("floor", lit(-inf))
    )
    remaining_probes_df = bounded_df.withColumn(
        "cell", expr("explode(slice(cells, 2, size(cells)))")
    )
    remaining_matches_df = search_cells(
        remaining_probes_df, index.rows, index.sizes, k, index.block_rows
    )
    return rank_top_k(
        first_matches_df.drop("rank").unionByName(remaining_matches_df), k
    ).drop("cell")


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    return filter_finite_vectors(df, id_column, vector_column).where(
        "exists(vector, x -> x != 0)"
    )
