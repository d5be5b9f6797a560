"""Test near-duplicate grouping against brute-force pairwise Jaccard similarity."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from dimhist.llm import queries, queries_sql
from dimhist.llm.minhash import (
    MinHashConfig,
    link_duplicates_in_block,
    build_shingle_sets,
    compute_signatures,
)
from dimhist.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.support import TEXT_SCHEMA, documents, words
from tests.support import assert_matches_sql, assert_rows_equal, table


def make_shingles(text, width):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_near_dedup(texts, config):
    shingle_sets, labels = [
        make_shingles(text, config.shingle_words) for text in texts
    ], list(range(len(texts)))
    for (a, first), (b, second) in combinations(enumerate(shingle_sets), 2):
        if first and 100 * len(first & second) >= config.percent * len(first | second):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (id_, len(shingle_sets[id_]), label, id_ == label)
        for id_, label in enumerate(labels)
    ]


def edited(base_words, seed, num_edits):
    edited_words = list(base_words)
    for i, word in zip(
        random.Random(seed).sample(range(len(base_words)), num_edits),
        words(f"edit {seed}", num_edits),
    ):
        edited_words[i] = word
    return " ".join(edited_words)


def test_groups_match_brute_force_with_small_blocks(spark, as_if_large):
    base = words("base", 120)
    chain = words("chain", 400)
    template = words("template", 80)
    texts = [edited(base, seed, seed % 5) for seed in range(90)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 9)]
    texts += [" ".join(template + words(seed, 4 + seed % 25)) for seed in range(50)]
    texts += [" ".join(words(f"alone {seed}", 60)) for seed in range(20)]
    random.Random(0).shuffle(texts)
    groups = find_near_duplicate_groups(
        documents(spark, texts).repartition(4), block_bytes=40_000
    )
    assert_rows_equal(groups, brute_force_near_dedup(texts, MinHashConfig()))


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    long_words = words("long", 150_000)
    boundary_words = words("even", 103)
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "",
        "One",
        "oNE ",
        "one two",
        "two one",
        "É a",
        "é a",
        "a b",
        "a b",
        "a\0",
    ]
    texts += [
        "a",
        "x x x x",
        "x x x x x x",
        "x x x",
        " ".join(long_words),
        edited(long_words, 1, 900),
    ]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:83]),
        " ".join(boundary_words[21:]),
    ]
    config = MinHashConfig(shingle_words=4)
    expected = brute_force_near_dedup(texts, config)
    assert [row[2] for row in expected[-3:]] == [19, 19, 21]
    assert_rows_equal(
        find_near_duplicate_groups(documents(spark, texts), config), expected
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    base = words("base", 200)
    other = " ".join(words("other", 50))
    schema = f"{TEXT_SCHEMA}, kept string, carried int, `content.x` int, leader int"
    original = (3, " ".join(base))
    null_id = (None, other)
    duplicate = (9, other)
    null_text = (11, None)
    rows = [
        original,
        (5, edited(base, 0, 1)),
        (4, " ".join(base)),
        null_id,
        duplicate,
        duplicate,
        null_text,
    ]
    deduped_df = drop_near_duplicates(
        table(spark, schema, [(*row, "no", 1, 2, None) for row in rows])
    )
    assert deduped_df.columns == [
        "doc_id",
        "text",
        "kept",
        "carried",
        "content.x",
        "leader",
    ]
    assert_rows_equal(
        deduped_df,
        [(*row, "no", 1, 2, None) for row in (original, null_id, duplicate, null_text)],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_block_of_near_duplicates_returns_one_link_per_duplicate():
    config, base = MinHashConfig(), words("base", 300)
    texts = pa.array([edited(base, seed, 1) for seed in range(200)])
    signatures = compute_signatures(
        *build_shingle_sets(texts, config.shingle_words), config.coordinates
    )
    ids = list(range(200))
    block = {
        "doc_id": ids,
        "text": texts,
        "prefix": signatures.tolist(),
        "label": ids,
        "is_leader": [i == 7 for i in ids],
    }
    links = link_duplicates_in_block(config, config.least_matches(), pa.table(block))
    assert links["root"].to_pylist() == [7] * 199


def test_collisions_follow_binomial_distribution_assumed_by_threshold():
    word_lists = [words(seed, 50) for seed in range(1000)]
    texts = pa.array(
        [
            " ".join(part)
            for word_list in word_lists
            for part in (word_list[:45], word_list[5:])
        ]
    )
    signatures = compute_signatures(*build_shingle_sets(texts, 1), 128)
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(128 * 0.8, abs=0.5)
    assert collisions.std() == pytest.approx(np.sqrt(128 * 0.8 * 0.2), rel=0.1)
    assert collisions.min() >= MinHashConfig().least_matches()


def test_rejects_signature_too_short_for_false_negative_rate():
    with pytest.raises(ValueError, match="too few"):
        MinHashConfig(coordinates=4)


def test_job_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, medium_dir),
        medium_dir,
        queries_sql.NEAR_DUPLICATE_GROUPS_SQL,
    )
