"""Test each corpus pipeline stage on sample documents with injected edge cases."""

from collections import Counter

import pytest

import corpus_pipeline
from dimhist.llm.frames import use_small_arrow_batches
from dimhist.llm.queries import SCHEMAS, read
from dimhist.sources.scratch import materialize
from tests.llm.support import words
from tests.support import settings, table

ORIGINAL, COPY, NEAR_COPY, JUNK = range(10_000, 10_004)


def make_sentences(seed, count):
    return " ".join(f"The {word} of the and, in that." for word in words(seed, count))


PASSAGE = make_sentences("passage", 9)
POPULAR = make_sentences("popular", 40)
POPULAR_IDS = range(40_000, 40_015)


@pytest.fixture(scope="module")
def stages(spark, medium_dir):
    """Return the pipeline's input rows, followed by the output rows of each stage."""
    text = make_sentences("original", 60)
    # The spam text is synthetic test data.
    injected = [
        (ORIGINAL, text),
        (COPY, text),
        (NEAR_COPY, f"{text} It is."),
        (JUNK, "BUY!! NOW!! CHEAP!! " * 80),
    ]
    injected += [
        (20_000 + seed, f"{make_sentences(seed, 30)}\n{PASSAGE}") for seed in range(12)
    ]
    injected += [
        (None, make_sentences("no id", 30)),
        (30_000, None),
        (30_001, ""),
        (30_002, make_sentences("long", 20_000)),
    ]
    injected += [(30_003, make_sentences("twice", 30))] * 2
    injected += [(id_, POPULAR) for id_ in POPULAR_IDS]
    injected_df = table(
        spark, SCHEMAS["documents"], [(*row, None, None, None) for row in injected]
    )
    docs = (
        read(spark, medium_dir, "documents")
        .union(injected_df)
        .selectExpr("*", "1 AS score", "2 AS kept", "3 AS size")
    )
    results = [docs.collect()]
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, medium_dir))
        results.append(docs.collect())
    return results


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_all_stages_except_last_preserve_columns(stages):
    for rows in stages[1:5]:
        assert rows[0].__fields__ == stages[0][0].__fields__
        assert {row[5:] for row in rows} == {(1, 2, 3)}


def test_quality_filter_drops_spam_and_keeps_most_documents(stages):
    assert JUNK not in ids(stages[1]) and len(stages[1]) > 0.8 * len(stages[0])


def test_deduplicates_shared_passage_without_dropping_documents(stages):
    assert ids(stages[2]) == ids(stages[1])
    texts = {row.doc_id: row.text for row in stages[2]}
    assert texts[20_000] == f"{make_sentences(0, 30)}\n{PASSAGE}"
    assert [texts[20_000 + seed] for seed in range(1, 12)] == [
        make_sentences(seed, 30) for seed in range(1, 12)
    ]
    assert all(
        row.n_chars == len(row.text) for row in stages[2] if row.text is not None
    )


def test_keeps_one_document_per_duplicate_group(stages):
    assert [ids(stages[2])[id_] for id_ in (ORIGINAL, COPY, NEAR_COPY, 30_003)] == [
        1,
        1,
        1,
        2,
    ]
    assert [ids(stages[3])[id_] for id_ in (ORIGINAL, COPY, NEAR_COPY, 30_003)] == [
        1,
        0,
        0,
        1,
    ]


def test_heavily_duplicated_document_reaches_mixing_stage_once(stages):
    assert [ids(stages[1])[id_] for id_ in POPULAR_IDS] == [1] * len(POPULAR_IDS)
    assert [
        (row.doc_id, row.text)
        for row in stages[3]
        if row.doc_id in POPULAR_IDS and row.text
    ] == [(POPULAR_IDS[0], POPULAR)]


def test_mixing_resamples_documents_and_preserves_token_count(stages):
    tokens_before, tokens_after = (
        sum(len((row.text or "").split()) for row in rows) for rows in stages[3:5]
    )
    max_doc_tokens = max(len((row.text or "").split()) for row in stages[3])
    assert abs(tokens_after - tokens_before) <= max_doc_tokens
    assert (
        ids(stages[4]).keys() < ids(stages[3]).keys()
        and max(ids(stages[4]).values()) == 3
    )


def test_encodes_every_mixed_row(stages):
    assert ids(stages[5]) == ids(stages[4])
    assert all(row.n_tokens == len(row.ids) > 0 for row in stages[5])


def test_reduces_arrow_batch_size_unless_already_configured(spark):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with settings(spark, {conf_key: "8m"}):
        use_small_arrow_batches(spark)
        assert spark.conf.get(conf_key) == "8m"
        spark.conf.unset(conf_key)
        use_small_arrow_batches(spark)
        assert spark.conf.get(conf_key) == "2m"


def test_handles_empty_corpus(spark, tmp_path):
    for name in ("documents", "labels"):
        table(spark, SCHEMAS[name], []).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
