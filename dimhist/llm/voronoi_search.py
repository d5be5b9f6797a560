"""Exact top-k inner product search, implemented as a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

An extra coordinate maps all vectors onto the unit sphere so that a higher inner product means a
shorter distance (Bachrach et al., 2014) and the triangle inequality applies. Queries and data are
assigned to their nearest pivots. Each cell is summarized by the distances to its farthest query and
its ``k + 1`` nearest rows. These summaries give each cell a *search radius*: no row farther from
its pivot can be in the top k for any of its queries. Neighbouring cells are grouped, and a row is
replicated only to groups with a search radius that covers it. Each group is searched exactly, in blocks.

Pruning depends on the data: it removes nearly all the work for clustered data, and none for
uniformly distributed high-dimensional data.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, inf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    floor,
    lit,
    row_number,
    transform,
)

from dimhist.llm.arrays import to_list_array, counts_to_offsets, find_run_starts
from dimhist.llm.frames import bounded_sample, nested_literal
from dimhist.llm.vectors import (
    count_rows_per_cell,
    l2_normalize,
    filter_finite_vectors,
    to_matrix,
    deduplicate_vectors,
    rank_top_k,
    search_cells,
)
from dimhist.sources.scratch import materialize, replace_materialized

_SAMPLED_ROWS_PER_PIVOT = 16
_KMEANS_STEPS = 5
# Added to every search radius to cover rounding error in the distances it is computed from.
_PRUNING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Voronoi:
    """Pivots that partition the unit sphere. ``longest`` is the maximum norm of the data vectors."""

    pivots: np.ndarray
    longest: float

    def distances(self, vectors: pa.Array, are_queries: bool) -> np.ndarray:
        """Return the distance from each vector, mapped onto the sphere, to each pivot."""
        matrix = to_matrix(vectors, self.pivots.shape[1] - 1)
        points = (
            np.pad(l2_normalize(matrix), [(0, 0), (0, 1)])
            if are_queries
            else _lift_to_unit_sphere(matrix / self.longest)
        )
        return _pairwise_distances(points, self.pivots)


@dataclass(frozen=True)
class Replication:
    """Grouped queries and the data rows replicated to each group that needs them. ``cell`` is the group id."""

    queries: DataFrame
    rows: DataFrame


def search_top_k(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    *,
    scale: int | None = None,
    max_pivots: int = 512,
    group_queries: int = 512,
    block_rows: int = 4096,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's ``k`` highest inner products.

    A query never matches its own id, and ties go to the smaller id. With ``scale``, each component ``x``
    is quantized to ``floor(scale * x)`` and scores are exact integers; ``ValueError`` is raised if they
    could overflow 64 bits. Rows with a null id, a null vector, or a null or non-finite component are
    dropped. Short and empty vectors are zero-padded. Rows are deduplicated by id, keeping the
    greatest vector. Other columns are ignored, and the result is empty if either input is. The
    tuning parameters affect performance only.
    """
    inputs = [
        filter_finite_vectors(df, id_column, vector_column) for df in (queries, data)
    ]
    if scale is not None:
        inputs = [
            df.withColumn("vector", transform("vector", lambda x: floor(x * scale)))
            for df in inputs
        ]
        if (
            _compute_vector_stats(inputs[0])[2] * _compute_vector_stats(inputs[1])[2]
            >= 2**63
        ):
            raise ValueError(f"scores at the scale {scale} may not fit 64 bits")
    replication = replicate_candidates(*inputs, k, max_pivots, group_queries)
    queries_with_floor = replication.queries.withColumn("floor", lit(-inf))
    return rank_top_k(
        search_cells(
            queries_with_floor,
            replication.rows,
            count_rows_per_cell(replication.rows),
            k,
            block_rows,
        ),
        k,
    ).drop("cell")


def replicate_candidates(
    queries: DataFrame, data: DataFrame, k: int, max_pivots: int, group_queries: int
) -> Replication:
    """Group ``vec_id, vector`` queries and replicate to each group the rows that could be in its results.

    Only the pivot sample and the cell summaries (``k + 2`` values per pivot) are collected to the driver.
    """
    voronoi = _choose_pivots(data, max_pivots)
    queries = _assign_pivots(queries, voronoi, are_queries=True)
    data = _assign_pivots(data, voronoi, are_queries=False)
    query_stats = queries.groupBy("pivot").agg(
        F.count("*").alias("rows"), F.max("distance").alias("radius")
    )
    distance_rank = row_number().over(Window.partitionBy("pivot").orderBy("distance"))
    nearest_rows = (
        data.select("pivot", "distance", distance_rank.alias("rank"))
        .where(col("rank") <= k + 1)
        .toArrow()
    )
    pivots, counts, radii = (
        values.to_numpy() for values in query_stats.toArrow().sort_by("pivot").columns
    )

    # k + 1 rows lie within `knn_bound` of a pivot, and so within `radius + knn_bound` of each of its queries.
    pivot_distances = _pairwise_distances(voronoi.pivots[pivots], voronoi.pivots)
    upper_bounds = np.sort(
        pivot_distances[:, nearest_rows["pivot"].to_numpy()]
        + nearest_rows["distance"].to_numpy(),
        axis=1,
    )
    knn_bound = upper_bounds[:, k] if len(nearest_rows) > k else inf
    search_radii = 2 * radii + knn_bound + _PRUNING_TOLERANCE
    groups = _group_cells(pivot_distances[:, pivots], counts, group_queries)
    group_order = np.argsort(groups)

    @arrow_udf("array<int>")
    def find_target_groups(vectors: pa.Array) -> pa.Array:
        within_radius = (
            voronoi.distances(vectors, are_queries=False)[:, pivots[group_order]]
            <= search_radii[group_order]
        )
        group_mask = np.logical_or.reduceat(
            within_radius, find_run_starts(groups[group_order]), axis=1
        )
        return to_list_array(
            np.nonzero(group_mask)[1].astype(np.int32),
            counts_to_offsets(group_mask.sum(axis=1)),
        )

    pivot_to_group = np.zeros(len(voronoi.pivots), np.int32)
    pivot_to_group[pivots] = groups
    group = nested_literal(pivot_to_group.tolist(), "array<int>")[col("pivot")]
    data_with_groups = replace_materialized(
        data,
        data.select("vec_id", "vector", find_target_groups("vector").alias("groups")),
    )
    return Replication(
        queries.select("vec_id", "vector", group.alias("cell")),
        data_with_groups.select("vec_id", "vector", explode("groups").alias("cell")),
    )


def _compute_vector_stats(vectors: DataFrame) -> tuple[int, int, float]:
    """Return the vector count, maximum dimension and maximum L2 norm."""
    norm_sql = "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"
    count, dim, max_norm = vectors.selectExpr(
        "count(*)", "max(size(vector))", f"max({norm_sql})"
    ).first()
    return count, dim or 1, max_norm or 1.0


def _choose_pivots(data: DataFrame, max_pivots: int) -> Voronoi:
    """Choose pivots by farthest-first traversal of a bounded sample, then refine with a few k-means steps."""
    count, dim, max_norm = _compute_vector_stats(data)
    sample = bounded_sample(
        data, ["vec_id"], max_pivots * _SAMPLED_ROWS_PER_PIVOT, seed=0
    ).toArrow()
    points = _lift_to_unit_sphere(
        to_matrix(sample["vector"], dim) / max_norm if count else np.zeros((1, dim))
    )
    pivot_indices = []
    min_distances = np.full(len(points), inf)
    for _ in range(min(max_pivots, max(1, ceil(sqrt(count))))):
        pivot_indices.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - points[pivot_indices[-1]], axis=1)
        )
    pivots = points[np.unique(pivot_indices)]
    for _ in range(_KMEANS_STEPS):
        cells = _pairwise_distances(points, pivots).argmin(axis=1)
        pivots = np.array(
            [points[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    return Voronoi(pivots, max_norm)


def _assign_pivots(
    vectors: DataFrame, voronoi: Voronoi, are_queries: bool
) -> DataFrame:
    """Materialize one row per id with its nearest ``pivot`` and the ``distance`` to it."""
    schema = f"vec_id long, vector {dict(vectors.dtypes)['vector']}, pivot int, distance double"
    return materialize(
        deduplicate_vectors(vectors).mapInArrow(
            partial(_assign_pivots_in_batches, voronoi, are_queries), schema
        )
    )


def _assign_pivots_in_batches(
    voronoi: Voronoi, are_queries: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distances = voronoi.distances(batch["vector"], are_queries)
        with_pivot = batch.append_column(
            "pivot", pa.array(distances.argmin(axis=1), pa.int32())
        )
        yield with_pivot.append_column("distance", pa.array(distances.min(axis=1)))


def _group_cells(
    pivot_distances: np.ndarray, counts: np.ndarray, group_queries: int
) -> np.ndarray:
    """Greedily group the largest unassigned cell with its nearest unassigned cells, up to ``group_queries`` queries."""
    groups = np.full(len(counts), -1)
    while len(unassigned := np.flatnonzero(groups < 0)):
        nearest = unassigned[
            np.argsort(
                pivot_distances[unassigned[counts[unassigned].argmax()], unassigned],
                kind="stable",
            )
        ]
        num_cells = max(
            1, np.searchsorted(np.cumsum(counts[nearest]), group_queries, "right")
        )
        groups[nearest[:num_cells]] = groups.max() + 1
    return groups


def _lift_to_unit_sphere(matrix: np.ndarray) -> np.ndarray:
    """Append a coordinate that gives each row unit norm. Input rows must have a norm of at most 1."""
    return np.column_stack(
        [matrix, np.sqrt(np.maximum(1 - (matrix**2).sum(axis=1), 0))]
    )


def _pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    squared_distances = points @ (-2 * other_points.T)
    squared_distances += (points**2).sum(axis=1)[:, None]
    squared_distances += (other_points**2).sum(axis=1)
    return np.sqrt(
        np.maximum(squared_distances, 0, out=squared_distances), out=squared_distances
    )
