"""Test apportionment against sequential seat allocation, and source mixing against its token targets."""

from collections import Counter
from dataclasses import replace
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from dimhist.llm import queries
from dimhist.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from dimhist.llm.mixing import (
    MixConfig,
    allocate_quotas,
    build_mixed_blocks,
    resample_documents,
    plan_mix,
)
from tests.llm.support import TEXT_SCHEMA, words
from tests.support import assert_rows_equal, table

TEXT_WITH_SOURCE_SCHEMA = f"{TEXT_SCHEMA}, source string"


@given(
    st.integers(0, 150),
    st.lists(st.tuples(st.integers(0, 40), st.integers(0, 60)), max_size=7),
)
def test_sainte_lague_allocates_seats_by_highest_quotient(seats, parties):
    votes = [Fraction(v) for v, _ in parties]
    caps = [cap for _, cap in parties]
    allocated = [0] * len(parties)
    for _ in range(seats):
        if eligible := [
            party
            for party in range(len(parties))
            if votes[party] and allocated[party] < caps[party]
        ]:
            allocated[
                max(
                    eligible,
                    key=lambda party: votes[party] / (2 * allocated[party] + 1),
                )
            ] += 1
    assert allocate_sainte_lague(seats, votes, caps) == allocated


def test_excess_over_cap_is_fully_redistributed():
    assert allocate_capped_shares(Fraction(100), [5, 2, 1, 0], [9, 30, 300, 50]) == [
        9,
        30,
        61,
        0,
    ]


@given(st.lists(st.integers(1, 20_000), min_size=1, max_size=12))
def test_exhausted_source_is_fully_allocated_even_if_smaller_than_a_block(small_sizes):
    sizes = {"x": 10**9, "y": 3 * 10**8} | {
        str(i): size for i, size in enumerate(small_sizes)
    }
    block_tokens, quotas = allocate_quotas(sizes, MixConfig((5, 2, 1)))
    for quota in quotas:
        allocated_tokens = min(
            block_tokens * quota.blocks_through_shard[-1], 3 * quota.size
        )
        assert abs(allocated_tokens - quota.target) <= (
            block_tokens if quota.source in ("x", "y") else 0
        )


def test_shard_quotas_are_filled_with_whole_blocks(spark, as_if_large):
    rows = [(id_, "w " * (5 + id_ % 37), "abbccccccc"[id_ % 10]) for id_ in range(300)]
    config = MixConfig({"a": 1, "b": 2, "c": 1}, shards=4, block_tokens=16)
    docs = table(spark, TEXT_WITH_SOURCE_SCHEMA, rows)
    plan = plan_mix(docs, config).collect()
    assert_rows_equal(plan_mix(docs.repartition(5), config), plan)
    assert plan_mix(docs, replace(config, seed=1)).sort("doc_id").collect() != sorted(
        plan
    )

    tokens_by_block = Counter()
    for row in plan:
        assert row.taken == sum(span.tokens for span in row.spans) <= 3 * row.size
        assert all(
            0 <= span.start < span.start + span.tokens <= row.size for span in row.spans
        )
        for span in row.spans:
            tokens_by_block[row.source, span.shard, span.block] += span.tokens
    assert set(tokens_by_block.values()) == {16}
    for quota in allocate_quotas({row.source: row.source_size for row in plan}, config)[
        1
    ]:
        assigned_shards = [
            shard for source, shard, _ in tokens_by_block if source == quota.source
        ]
        assert (
            tuple(sum(shard <= last for shard in assigned_shards) for last in range(4))
            == quota.blocks_through_shard
        )
        assert abs(16 * len(assigned_shards) - quota.target) <= 16


def test_blocks_match_plan_and_reconstruct_texts(spark, as_if_large):
    texts = {id_: " \n"[id_ % 2].join(words(id_, 5 + id_ % 37)) for id_ in range(120)}
    docs = table(
        spark,
        TEXT_WITH_SOURCE_SCHEMA,
        [(id_, text, "abbccccccc"[id_ % 10]) for id_, text in texts.items()],
    )
    config = MixConfig({"a": 1, "b": 2, "c": 1}, shards=4, block_tokens=16)
    plan = plan_mix(docs, config).collect()
    blocks = build_mixed_blocks(docs, config).sort("source", "block").collect()
    pieces = [(block, piece) for block in blocks for piece in block.pieces]
    assert {block.tokens for block in blocks} == {16}
    assert_rows_equal(
        [
            (
                piece.doc_id,
                block.shard,
                block.block,
                piece.start,
                len(piece.text.split()),
            )
            for block, piece in pieces
        ],
        [
            (row.doc_id, span.shard, span.block, span.start, span.tokens)
            for row in plan
            for span in row.spans
        ],
    )
    prefix = ""
    for _, piece in pieces:
        prefix = prefix + piece.text if piece.start else piece.text
        assert texts[piece.doc_id].startswith(prefix)


def test_builds_blocks_from_edge_case_rows(spark):
    long_text = "w\t" * 300_000
    rows = [
        (1, None, "a"),
        (2, " \n", ""),
        (None, " x\vy", "a"),
        (4, "q", None),
        (4, "p", None),
        (5, long_text, "é"),
    ]
    docs = table(
        spark,
        f"{TEXT_WITH_SOURCE_SCHEMA}, size string, words int",
        [(*row, "mine", None) for row in rows],
    )
    texts_by_source = {}
    for block in (
        build_mixed_blocks(docs, MixConfig((1,), share=3, block_tokens=64))
        .sort("block")
        .collect()
    ):
        texts_by_source.setdefault(block.source, []).extend(
            piece.text for piece in block.pieces
        )
    assert "".join(texts_by_source.pop("é")) == long_text * 3
    assert texts_by_source == {"a": ["x\vy"] * 3, None: ["p", "q"] * 3}


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = "w\t" * 300_000
    rows = [
        (1, None, "a"),
        (2, " \n", ""),
        (None, "x y z", "a"),
        (4, "p", None),
        (4, "p", None),
        (5, long_text, "é"),
    ]
    docs = table(
        spark,
        f"{TEXT_WITH_SOURCE_SCHEMA}, size string, copies int",
        [(*row, "mine", None) for row in rows],
    )
    plan = plan_mix(docs, MixConfig((5, 2, 1), block_tokens=2))
    expected = [
        (1, 0, 2, 6.0, 0),
        (2, 0, 0, 0.0, 0),
        (None, 2, 2, 6.0, 6),
        *[(4, 1, 2, 6.0, 3)] * 2,
    ]
    assert_rows_equal(
        plan.drop("source", "spans"),
        [*expected, (5, 300_000, 300_000, 299_992.0, 299_992)],
    )
    assert_rows_equal(
        resample_documents(docs, plan),
        [(*row, "mine", None) for row in [*rows[2:5] * 3, rows[5]]],
    )


def test_empty_input_returns_no_rows(spark):
    docs = table(spark, TEXT_WITH_SOURCE_SCHEMA, [])
    assert resample_documents(docs, plan_mix(docs, MixConfig((1,)))).count() == 0
    assert build_mixed_blocks(docs, MixConfig((1,))).count() == 0


def test_rejects_too_many_sources(spark):
    with pytest.raises(ValueError, match="max_sources"):
        plan_mix(
            table(spark, TEXT_WITH_SOURCE_SCHEMA, [(1, "x", "a"), (2, "y", "b")]),
            MixConfig((1,), max_sources=1),
        )


def test_job_meets_token_target_for_every_source(spark, medium_dir):
    docs = queries.read(spark, medium_dir, "documents")
    rows = queries.source_mix(spark, medium_dir).join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    assert all(
        row.size == len(row.text.encode().split()) and 0 <= row.taken <= 3 * row.size
        for row in rows
    )
    sources = sorted({(row.source, row.source_size, row.target) for row in rows})
    assert sum(target for *_, target in sources) == pytest.approx(
        sum(row.size for row in rows)
    )
    tokens_per_weight = max(
        target / (5, 2, 1)[i % 3] for i, (*_, target) in enumerate(sources)
    )
    for i, (source, size, target) in enumerate(sources):
        assert target == pytest.approx(
            min(3 * size, tokens_per_weight * (5, 2, 1)[i % 3])
        )
        assert sum(row.taken for row in rows if row.source == source) == pytest.approx(
            target, rel=0.005
        )
