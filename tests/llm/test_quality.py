"""Test the quality classifier on held-out labels and edge-case rows."""

import numpy as np
import pytest

from dimhist.llm import queries
from dimhist.llm.quality import (
    TrainingConfig,
    filter_by_quality_score,
    quality_score,
    count_training_shards,
    train_quality,
)
from tests.llm.support import TEXT_SCHEMA, documents, words
from tests.support import assert_rows_equal, table

LABEL_SCHEMA = "doc_id long, quality int"


def prose(seed, count=80):
    return " ".join(f"the {word}" for word in words(seed, count))


def shouting(seed, count=80):
    """Generate synthetic all-caps spam as a low-quality example."""
    return " ".join(f"{word.upper()}!!" for word in words(seed, count))


TEXTS_BY_ID = [(prose if seed % 2 else shouting)(seed) for seed in range(60)]
TRUE_LABELS = [(seed, seed % 2) for seed in range(60)]


@pytest.fixture(scope="module")
def weights(spark):
    return train_quality(
        documents(spark, TEXTS_BY_ID), table(spark, LABEL_SCHEMA, TRUE_LABELS)
    )


def test_predicts_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = queries.quality_scores(spark, data_dir).join(
        queries.read(spark, data_dir, "labels"), "doc_id"
    )
    positive_rate = dict(
        scores.where("held_out").groupBy("quality").avg("predicted").collect()
    )
    assert positive_rate[1] >= 0.98 and positive_rate[0] <= 0.15


def test_weights_ignore_partitioning_duplicates_and_invalid_labels(spark, weights):
    docs = documents(spark, [*TEXTS_BY_ID, None, "unlabelled"])
    labels = table(
        spark,
        LABEL_SCHEMA,
        [*TRUE_LABELS, *TRUE_LABELS[:9], (None, 1), (60, None), (61, 7), (999, 0)],
    )
    assert np.array_equal(
        train_quality(docs.union(docs).repartition(5), labels.repartition(3)), weights
    )


def test_shard_averaged_weights_from_capped_sample_classify_correctly(spark):
    config = TrainingConfig(max_examples=40, shard_examples=15)
    averaged_weights = train_quality(
        documents(spark, TEXTS_BY_ID), table(spark, LABEL_SCHEMA, TRUE_LABELS), config
    )
    unseen_df = documents(spark, [prose("a"), shouting("b")])
    assert [
        row.doc_id
        for row in filter_by_quality_score(unseen_df, averaged_weights, 0.5).collect()
    ] == [0]


def test_longer_texts_use_more_training_shards(spark):
    config = TrainingConfig(shard_examples=10, shard_bytes=1000)
    short_df, long_df, huge_df = (
        documents(spark, ["x" * length] * 20) for length in (10, 300, 5000)
    )
    assert [
        count_training_shards(docs, config)
        for docs in (short_df, long_df, long_df.union(long_df), huge_df)
    ] == [2, 6, 6, 20]


def test_scores_full_text_and_treats_null_as_empty(spark, weights):
    texts = [
        None,
        "",
        " \n",
        prose("a", 2000) + " " + shouting("b", 200_000),
        prose("c"),
        prose("c"),
    ]
    null_score, empty_score, blank_score, spam_score, prose_score, duplicate_score = (
        row[0]
        for row in documents(spark, texts).select(quality_score(weights)).collect()
    )
    assert 0 < null_score == empty_score == blank_score < 1
    assert spam_score < 0.3 < prose_score == duplicate_score


def test_filter_preserves_input_columns(spark, weights):
    prose_row = (None, prose("a"), "mine", None)
    docs = table(
        spark,
        f"{TEXT_SCHEMA}, score string, label int",
        [prose_row, prose_row, (2, shouting("b"), "mine", 1)],
    )
    assert_rows_equal(
        filter_by_quality_score(docs, weights, 0.3), [prose_row, prose_row]
    )


def test_score_is_one_half_without_training_examples(spark):
    untrained = train_quality(documents(spark, []), table(spark, LABEL_SCHEMA, []))
    assert (
        documents(spark, ["anything"]).select(quality_score(untrained)).first()[0]
        == 0.5
    )
    assert filter_by_quality_score(documents(spark, []), untrained, 0.3).count() == 0
