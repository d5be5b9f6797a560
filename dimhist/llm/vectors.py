"""Shared vector search utilities: input preparation and exact search within cells."""

from collections.abc import Mapping
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    get,
    lit,
    pmod,
    row_number,
    sequence,
)

from dimhist.llm.arrays import concat_ranges, find_run_starts
from dimhist.llm.frames import quoted_col, nested_literal

# Number of queries scored against a block of candidates at a time.
_QUERY_BATCH_SIZE = 128
# Conservative bound on matrix product rounding error, relative to the product of the two vector norms.
_ROUNDING_TOLERANCE = 1e-11


def filter_finite_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for rows with a non-null id and only finite vector components."""
    typed_df = df.select(
        quoted_col(id_column).cast("long"),
        quoted_col(vector_column).cast("array<double>"),
    )
    is_finite = "forall(vector, x -> abs(x) < double('infinity'))"
    return typed_df.toDF("vec_id", "vector").where(
        f"vec_id IS NOT NULL AND {is_finite}"
    )


def deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the lexicographically greatest vector."""
    return vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert a list column to a matrix with ``dim`` columns, zero-padding shorter vectors."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(dim, lengths.max(initial=0))), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dim]


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def count_rows_per_cell(df: DataFrame) -> dict[int, int]:
    """Count the rows in each ``cell``. Safe to collect because every search bounds its number of cells."""
    return dict(df.groupBy("cell").count().collect())


def search_cells(
    queries: DataFrame,
    candidates: DataFrame,
    candidate_counts: Mapping[int, int],
    k: int,
    block_rows: int,
) -> DataFrame:
    """Return ``query_id, vec_id, score, cell`` rows that include each query's top ``k`` within its cells.

    Both inputs have ``cell``, ``vec_id`` and ``vector``, and ``candidate_counts`` is keyed by cell. Queries
    also have a ``floor``, below which scores can be pruned. Both sides of a cell are split into blocks
    of about ``block_rows``, so a task holds one block of each regardless of cell size.
    """

    def build_block_columns(counts: Mapping[int, int]) -> tuple[Column, Column]:
        blocks_per_cell = [
            max(1, ceil(counts.get(cell, 0) / block_rows))
            for cell in range(max(counts, default=0) + 1)
        ]
        num_blocks = coalesce(
            get(nested_literal(blocks_per_cell, "array<int>"), "cell"), lit(1)
        )
        return pmod(F.hash("vec_id"), num_blocks), explode(
            sequence(lit(0), num_blocks - 1)
        )

    (query_block, all_query_blocks), (candidate_block, all_candidate_blocks) = (
        build_block_columns(count_rows_per_cell(queries)),
        build_block_columns(candidate_counts),
    )
    tiled_queries = queries.select(
        "cell", query_block, all_candidate_blocks, "vec_id", "vector", "floor"
    )
    tiled_candidates = candidates.select(
        "cell", all_query_blocks, candidate_block, "vec_id", "vector"
    )
    tile_keys = ["cell", "query_block", "block"]
    tiles = tiled_queries.toDF(*tile_keys, "query_id", "query", "floor").groupBy(
        *tile_keys
    )
    tiles = tiles.cogroup(
        tiled_candidates.toDF(*tile_keys, "vec_id", "vector").groupBy(*tile_keys)
    )
    score_type = candidates.schema["vector"].dataType.elementType.simpleString()
    schema = f"query_id long, vec_id long, score {score_type}, cell int"
    return tiles.applyInArrow(
        lambda left, right: _top_k_in_tile(left, right, k), schema
    )


def rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` rows by score with a 1-based ``rank``, breaking ties by smaller ``vec_id``."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "cell"
    ).where(col("rank") <= k)


def _top_k_in_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Shortlist with a matrix product, then rescore in a fixed summation order so that equal vectors tie."""
    dim = pc.max(pc.list_value_length(candidates["vector"])).as_py() or 1
    query_matrix = to_matrix(queries["query"], dim)
    candidate_matrix = to_matrix(candidates["vector"], dim)
    query_ids, candidate_ids, min_scores = (
        column.to_numpy()
        for column in (queries["query_id"], candidates["vec_id"], queries["floor"])
    )
    transposed = candidate_matrix.T.astype(np.float64)
    error_bounds = (
        _ROUNDING_TOLERANCE
        * np.linalg.norm(query_matrix, axis=1)
        * np.linalg.norm(candidate_matrix, axis=1).max(initial=0)
    )

    batch_results = [
        (query_ids[:0], candidate_ids[:0], np.zeros(0, candidate_matrix.dtype))
    ]
    for start in range(
        0, len(query_matrix) if len(candidate_matrix) else 0, _QUERY_BATCH_SIZE
    ):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        approx_scores = query_matrix[batch] @ transposed
        thresholds = min_scores[batch]
        if len(candidate_matrix) > k:
            thresholds = np.maximum(
                thresholds, np.partition(approx_scores, -k - 1, axis=1)[:, -k - 1]
            )
        query_idx, candidate_idx = np.nonzero(
            (approx_scores >= (thresholds - error_bounds[batch])[:, None])
            & (query_ids[batch, None] != candidate_ids)
        )
        scores = sum(
            query_matrix[batch, axis][query_idx] * candidate_matrix[candidate_idx, axis]
            for axis in range(dim)
        )
        order = np.lexsort((candidate_ids[candidate_idx], -scores, query_idx))
        top_k_idx = order[
            concat_ranges(0, np.diff(find_run_starts(query_idx), append=len(query_idx)))
            < k
        ]
        batch_results.append(
            (
                query_ids[batch][query_idx[top_k_idx]],
                candidate_ids[candidate_idx[top_k_idx]],
                scores[top_k_idx],
            )
        )

    matches = pa.table(
        [np.concatenate(values) for values in zip(*batch_results)],
        ["query_id", "vec_id", "score"],
    )
    return matches.append_column(
        "cell", candidates["cell"].take(np.zeros(len(matches), np.int32))
    )
