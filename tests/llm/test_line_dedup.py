"""Test line deduplication against an in-memory reference implementation."""

import random
from collections import defaultdict

import pytest

from dimhist.llm import queries, queries_sql
from dimhist.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from tests.llm.support import TEXT_SCHEMA, documents, words
from tests.support import assert_matches_sql, assert_rows_equal, table


def brute_force_line_dedup(texts, min_documents, keep_first):
    occurrences_by_line = defaultdict(list)
    for id_, text in enumerate(texts):
        for position, line in enumerate(text.split("\n")):
            occurrences_by_line[line.encode().strip().lower()].append((id_, position))
    frequent = (
        occurrences
        for key, occurrences in occurrences_by_line.items()
        if key and len(dict(occurrences)) >= min_documents
    )
    dropped = {
        occurrence
        for occurrences in frequent
        for occurrence in occurrences[keep_first:]
    }
    for id_, text in enumerate(texts):
        lines = text.split("\n")
        retained_lines = [
            line
            for position, line in enumerate(lines)
            if (id_, position) not in dropped
        ]
        yield id_, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize(
    "min_documents, keep_first", [(1, True), (2, True), (10, False), (60, False)]
)
def test_deduplicates_across_batches_and_partitions(
    spark, as_if_large, min_documents, keep_first
):
    rng = random.Random(0)
    lines = ["hot", " HOT\r", "", " \t", "É", "é", " hot", *words("lines", 90)]
    weights = [1 / rank for rank in range(1, len(lines) + 1)]
    texts = [
        "\n".join(rng.choices(lines, weights, k=rng.randint(1, 14))) for _ in range(80)
    ] + ["only here\n" * 40]
    docs = documents(spark, texts).repartition(3)
    cleaned = apply_bitmaps(
        docs, build_keep_bitmaps(docs, min_documents, keep_first), counts=True
    )
    assert_rows_equal(
        cleaned, list(brute_force_line_dedup(texts, min_documents, keep_first))
    )


def test_bitmaps_are_run_length_encoded_and_omit_unchanged_documents(spark):
    docs = documents(
        spark, ["a\nb", "x\ny\na\nb\na\nz\nb", "other", "a\n" * 100_000 + "end"]
    )
    assert_rows_equal(
        build_keep_bitmaps(docs).select("doc_id", "flips"),
        [(1, [2, 5, 6, 7]), (3, [0, 100_000])],
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = "w" * 3_000_000
    rows = [
        (None, "a\nb"),
        (1, None),
        (2, ""),
        (3, "c\nA"),
        (3, "c\nA"),
        (3, "b\nc"),
        (4, "b"),
        (5, long_text),
        (6, long_text),
    ]
    expected_texts = ["a\nb", None, "", "c", "c", "c", "", long_text, ""]
    docs = table(
        spark,
        f"{TEXT_SCHEMA}, flips int, text_hash string, lines int",
        [(*row, 1, None, 2) for row in rows],
    )
    expected = [(id_, text, 1, None, 2) for (id_, _), text in zip(rows, expected_texts)]
    assert_rows_equal(apply_bitmaps(docs, build_keep_bitmaps(docs)), expected)


def test_counts_lines_in_unchanged_documents(spark):
    docs = documents(spark, [None, "", "\n", "é\r\n\nb\n", "b\n"])
    expected = [
        (0, None, 1, 0),
        (1, "", 1, 0),
        (2, "\n", 2, 0),
        (3, "é\r\n\nb\n", 4, 0),
        (4, "", 2, 1),
    ]
    assert_rows_equal(
        apply_bitmaps(docs, build_keep_bitmaps(docs), counts=True), expected
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert apply_bitmaps(docs, build_keep_bitmaps(docs)).count() == 0


def test_job_matches_reference_sql(spark, medium_dir):
    result = queries.boilerplate_digests(spark, medium_dir)
    assert_matches_sql(result, medium_dir, queries_sql.BOILERPLATE_REMOVAL_SQL)
