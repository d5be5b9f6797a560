"""Helpers for small synthetic corpora, and Spark settings that force the large-data code paths."""

import random

import numpy as np

from dimhist.llm.frames import BROADCAST_BYTES_CONF
from dimhist.operators.skew import HOT_GROUP_ROWS_CONF
from tests.support import table

TEXT_SCHEMA = "doc_id long, text string"
VECTOR_SCHEMA = "vec_id long, embedding array<double>"

# Disable broadcasts and partition coalescing, salt even small groups, and use tiny Arrow batches.
LARGE_DATA_CONF = {
    BROADCAST_BYTES_CONF: "-1",
    HOT_GROUP_ROWS_CONF: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def words(seed, count):
    """Generate random words that are unlikely to overlap with those from other seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 11)))
        for _ in range(count)
    ]


def documents(spark, texts):
    """Create a documents DataFrame from texts, with sequential IDs starting at 0."""
    return table(spark, TEXT_SCHEMA, list(enumerate(texts)))


def embeddings(spark, vectors):
    """Create an embeddings DataFrame from a matrix or list, with sequential IDs starting at 0."""
    return table(
        spark,
        VECTOR_SCHEMA,
        list(
            enumerate(vectors.tolist() if isinstance(vectors, np.ndarray) else vectors)
        ),
    )


def make_clustered_vectors(seed, count, dim=8, clusters=12, spread=0.02):
    """Generate tightly clustered vectors of approximately unit length."""
    rng = np.random.default_rng(seed)
    centroids = rng.standard_normal((clusters, dim))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids[rng.integers(clusters, size=count)] + spread * rng.standard_normal(
        (count, dim)
    )


def brute_force_top_k(vectors_by_id, query_ids, k):
    """Return ``(query_id, rank, vec_id, score)`` for each query's top k by inner product, excluding itself."""
    ids = np.array(list(vectors_by_id))
    matrix = np.array(list(vectors_by_id.values()))
    results = []
    for query_id in query_ids:
        scores = np.cumsum(matrix * np.array(vectors_by_id[query_id]), axis=1)[:, -1]
        top_k = [row for row in np.lexsort((ids, -scores)) if ids[row] != query_id][:k]
        results += [
            (query_id, rank, ids[row].item(), scores[row].item())
            for rank, row in enumerate(top_k, 1)
        ]
    return results
