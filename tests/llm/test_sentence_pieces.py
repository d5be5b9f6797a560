"""Test encoding and decoding against the sentencepiece library."""

import os
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from dimhist.llm import queries
from dimhist.llm.sentence_pieces import decode, encode, load_model, round_trip
from tests.llm.support import TEXT_SCHEMA, documents, words
from tests.support import assert_rows_equal, table

# Synthetic edge cases: unusual whitespace, special token literals, rare characters and very long words.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  a  b ",
    "a▁b",
    "▁",
    "\n\ta\r\n",
    "<s>x</s><unk><0x41>",
    "\0�😀𓀀",
    "漢字かな" * 300,
]
EDGE_CASE_TEXTS += [
    " " * 1000 + "x",
    "-" * 5001,
    "ab" * 20_000,
    "the" * 999,
    " ".join(words("long", 400_000)),
]

FRAGMENTS = (
    st.sampled_from(
        [" ", "  ", "▁", "a", "aa", "the", "ing", "=", "-", "\n", "é", "0", "."]
    )
    | st.text()
)


@pytest.fixture(scope="module")
def model():
    return load_model()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(
            st.builds(str.__mul__, FRAGMENTS, st.sampled_from([1, 1, 2, 17, 300]))
        ).map("".join)
    )
)
def test_batch_encode_and_decode_match_sentencepiece(model, library, texts):
    ids = model.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert model.decode(ids).to_pylist() == [
        library.decode(row) for row in ids.to_pylist()
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.integers(0, 270)
            | st.integers(0, 31_999)
            | st.sampled_from([0, 1, 2, 28_705])
        )
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(model, library, rows):
    assert model.decode(pa.array(rows, pa.list_(pa.int32()))).to_pylist() == [
        library.decode(row) for row in rows
    ]


def test_round_trip_handles_edge_case_rows(spark, model, library):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "twice"), (3, "twice")]
    docs = table(
        spark, f"{TEXT_SCHEMA}, ids int, decoded int", [(*row, 1, None) for row in rows]
    )
    expected = [
        (id_, ids := library.encode(text or ""), library.decode(ids))
        for id_, text in rows
    ]
    assert [tuple(row) for row in round_trip(docs, model).collect()] == expected
    assert_rows_equal(
        decode(encode(docs, model), model), [(id_, text) for id_, _, text in expected]
    )


def test_decode_skips_null_and_out_of_range_ids(spark, model):
    tokens = table(
        spark,
        "doc_id long, ids array<long>",
        [(1, None), (2, [264, None, -1, 2**40, 287])],
    )
    assert_rows_equal(decode(tokens, model), [(1, ""), (2, "a b")])


def test_invalid_utf8_bytes_become_replacement_characters(spark, model):
    # The input is deliberately invalid UTF-8.
    docs = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    assert round_trip(docs, model).first().decoded == "a�b"


def test_empty_input_returns_no_rows(spark, model):
    assert decode(encode(documents(spark, []), model), model).count() == 0


def test_job_digests_match_sentencepiece(spark, medium_dir, library):
    def compute_digests(text):
        ids = library.encode(text)
        return len(ids), *(
            sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), library.decode(ids))
        )

    expected = [
        (row.doc_id, *compute_digests(row.text))
        for row in queries.read(spark, medium_dir, "documents").collect()
    ]
    assert_rows_equal(queries.token_digests(spark, medium_dir), expected)
