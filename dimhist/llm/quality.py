"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The features are unigrams and bigrams of words and word shapes, plus a log-scale length bucket. A shape
encodes the classes of a word's first and last characters and whether it repeats the previous word,
which lets the model generalize to unseen words.

Training follows McMahan et al. (2013). Examples are partitioned into shards, each task trains on one
shard, and Spark averages the weights. Scoring is one sparse dot product per text, with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from dimhist.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_to_bytes,
    hash_spans,
    mix64,
    iter_chunk_slices,
    find_run_starts,
    find_word_spans,
)
from dimhist.llm.frames import (
    bounded_sample,
    quoted_col,
    text_or_empty,
    select_id_and_text,
)
from dimhist.sources.scratch import materialize, tidying_up

_BATCH_BYTES = 256 << 10
# The first features are not hashed: the intercept, then one for each bit length of the word count.
_FIXED_FEATURES = 64

# Byte classes: lowercase or non-ASCII, uppercase, and digit. Every other byte is its own class.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[0x80:] = ord("a")
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training the classifier."""

    max_examples: int = (
        20_000  # Maximum labelled documents to use; larger inputs are sampled with the seed.
    )
    shard_examples: int = 2_000  # Approximate number of examples per training task.
    shard_bytes: int = (
        16 << 20
    )  # Shards get fewer examples if their text would exceed this many bytes.
    feature_bits: int = 18
    epochs: int = 8
    alpha: float = (
        0.5  # The learning rate of a weight is alpha / (beta + the norm of its gradients).
    )
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    seed: int = 0


@tidying_up()
def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    training: TrainingConfig = TrainingConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> np.ndarray:
    """Train the binary classifier and return its weights, which do not depend on input partitioning.

    Features come only from the text. Labels other than 0 or 1, or with a null or unknown id, are
    ignored. Duplicate rows count once, and conflicting labels are averaged. With no examples, all
    weights are 0 and every text scores 0.5.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    raw_labels = labels.select(
        quoted_col(id_column).alias("doc_id"),
        quoted_col(label_column).cast("double").alias("label"),
    )
    valid_labels = (
        raw_labels.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    matched_labels = valid_labels.join(
        texts.select("doc_id").distinct(), "doc_id", "semi"
    )
    sampled_labels = materialize(
        bounded_sample(matched_labels, ["doc_id"], training.max_examples, training.seed)
    )
    examples = materialize(texts.join(broadcast(sampled_labels), "doc_id"))

    # Partition directly by shard id: hashing so few ids would give some tasks several shards and others none.
    num_shards = count_training_shards(examples, training)
    with_shard_ids = examples.withColumn(
        "shard", pmod(F.hash("doc_id"), lit(num_shards))
    )
    shards = (
        with_shard_ids.repartitionById(num_shards, "shard").distinct().groupBy("shard")
    )
    shard_weights = shards.applyInArrow(
        lambda shard: _fit_ftrl_shard(shard, training), "feature long, weight double"
    )
    # Sum as decimals so the result does not depend on summation order.
    sums = (
        shard_weights.groupBy("feature")
        .agg(expr("double(sum(cast(weight AS decimal(24, 12)))) AS total"))
        .toArrow()
    )
    weights = np.zeros(_FIXED_FEATURES + (1 << training.feature_bits))
    weights[sums["feature"].to_numpy()] = sums["total"].to_numpy() / num_shards
    return weights


def count_training_shards(examples: DataFrame, training: TrainingConfig) -> int:
    """Return the number of training shards for ``doc_id, text`` examples. Duplicate rows count once."""
    sizes = examples.select(
        "doc_id", xxhash64("text"), octet_length("text").alias("bytes")
    ).distinct()
    num_docs, total_bytes = sizes.selectExpr(
        "count(DISTINCT doc_id)", "nvl(sum(bytes), 0)"
    ).first()
    return max(
        1,
        ceil(num_docs / training.shard_examples),
        min(num_docs, ceil(total_bytes / training.shard_bytes)),
    )


def quality_score(weights: np.ndarray, text_column: str = "text") -> Column:
    """Return the predicted probability of label 1 for the full text. Null is scored as an empty string."""
    feature_bits = (len(weights) - _FIXED_FEATURES).bit_length() - 1

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        margins = np.zeros(len(texts))
        for chunk in iter_chunk_slices(texts, _BATCH_BYTES):
            rows, features, values = _extract_features(texts[chunk], feature_bits)
            margins[chunk] = np.bincount(rows, weights[features] * values)
        return pa.array(_sigmoid(margins))

    return score(text_or_empty(text_column))


def filter_by_quality_score(
    docs: DataFrame, weights: np.ndarray, threshold: float, *, text_column: str = "text"
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving duplicates and all columns."""
    return docs.where(quality_score(weights, text_column) >= threshold)


def _extract_features(
    texts: pa.Array, feature_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse COO matrix as (rows, features, values). An n-gram's value is ``sqrt(count / word count)``."""
    data, offsets = flatten_to_bytes(texts)
    starts, stops, word_offsets = find_word_spans(data, offsets)
    word_counts = np.diff(word_offsets)
    row_ids = np.arange(len(texts))

    def lag(tokens: np.ndarray) -> np.ndarray:
        shifted = np.roll(tokens, 1)
        shifted[word_offsets[:-1][word_counts > 0]] = 1
        return shifted

    words = hash_spans(data, starts, stops)
    shapes = mix64(
        _BYTE_CLASSES[data[starts]] << 16
        | _BYTE_CLASSES[data[stops - 1]] << 8
        | (words == lag(words))
    )
    ngrams = [
        ngram
        for tokens in (words, shapes)
        for ngram in (tokens, mix64(lag(tokens) * GOLDEN_RATIO_64 + tokens))
    ]
    row_bits = np.repeat(row_ids << feature_bits, word_counts)
    packed_keys = np.sort(
        np.concatenate(
            [
                row_bits | (ngram >> (64 - feature_bits)).view(np.int64)
                for ngram in ngrams
            ]
        )
    )
    run_starts = find_run_starts(packed_keys)
    rows = packed_keys[run_starts] >> feature_bits
    buckets = packed_keys[run_starts] & ((1 << feature_bits) - 1)
    term_frequencies = np.diff(run_starts, append=len(packed_keys)) / word_counts[rows]
    return (
        np.concatenate([row_ids, row_ids, rows]),
        np.concatenate(
            [
                np.zeros_like(row_ids),
                1 + np.frexp(word_counts)[1],
                _FIXED_FEATURES + buckets,
            ]
        ),
        np.concatenate([np.ones(2 * len(texts)), np.sqrt(term_frequencies)]),
    )


def _iter_sparse_rows(
    texts: pa.Array, feature_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for chunk in iter_chunk_slices(texts, _BATCH_BYTES):
        rows, features, values = _extract_features(texts[chunk], feature_bits)
        order = np.argsort(rows, kind="stable")
        row_splits = find_run_starts(rows[order])[1:]
        features = features[order].astype(np.int32)
        values = values[order].astype(np.float32)
        yield from zip(np.split(features, row_splits), np.split(values, row_splits))


def _fit_ftrl_shard(shard: pa.Table, training: TrainingConfig) -> pa.Table:
    """Run online FTRL updates on one shard in a seeded order and return the non-zero weights."""
    shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    examples = list(_iter_sparse_rows(shard["text"], training.feature_bits))
    labels = shard["label"].to_numpy()
    z_state, norm_state = np.zeros((2, _FIXED_FEATURES + (1 << training.feature_bits)))

    def compute_weights(z: np.ndarray, norms: np.ndarray) -> np.ndarray:
        soft_thresholded = z - np.clip(z, -training.l1, training.l1)
        return -soft_thresholded / (
            (training.beta + norms) / training.alpha + training.l2
        )

    rng = np.random.default_rng(training.seed)
    for _ in range(training.epochs):
        for row in rng.permutation(len(examples)):
            features, values = examples[row]
            features = features.astype(np.intp)
            z, norms = z_state[features], norm_state[features]
            weights = compute_weights(z, norms)
            gradient = (_sigmoid((weights * values).sum()) - labels[row]) * values
            norm_state[features] = new_norms = np.sqrt(norms**2 + gradient**2)
            z_state[features] = (
                z + gradient - (new_norms - norms) / training.alpha * weights
            )

    weights = compute_weights(z_state, norm_state)
    features = np.flatnonzero(weights)
    return pa.table({"feature": features, "weight": weights[features]})


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
