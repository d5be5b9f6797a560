"""SentencePiece BPE encoding and decoding that matches the output of the sentencepiece library.

The library is only used to load the model file. Tasks process flat numpy arrays, half a megabyte of text
at a time, without a shuffle. All three operators return one row per input row, including duplicates
and rows with a null id. They ignore other columns and never truncate text.
"""

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from dimhist.llm.arrays import split_batches
from dimhist.llm.frames import quoted_col, select_id_and_text
from dimhist.llm.piece_model import SPACE_MARK, PieceModel

_BATCH_BYTES = 512 << 10
_BATCH_IDS = 256 << 10
# Used to detect normalising models and unigram models, which encode this text differently.
_PROBE_TEXT = "  Ｆｕｌｌ  width,\tﬁne é unbelievability thereinafterwards 12345 \n"


def load_model(
    name: str = "piece_bpe_32k.model", directory: str | None = None
) -> PieceModel:
    """Load a model from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable.

    Raises ``ValueError`` unless it is a BPE model with byte fallback that does not normalise text
    and has no pieces that span words.
    """
    processor = SentencePieceProcessor(
        model_file=os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
    )
    ids = range(processor.get_piece_size())
    special_token_checks = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    normal_ids = (
        id_ for id_ in ids if not any(check(id_) for check in special_token_checks)
    )
    pieces = {
        processor.id_to_piece(id_).replace(SPACE_MARK, " "): id_ for id_ in normal_ids
    }
    byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    has_valid_pieces = all(
        " " not in piece.lstrip(" ") and all(map(pieces.__contains__, piece))
        for piece in pieces
    )
    if not has_valid_pieces or not all(map(processor.is_byte, byte_ids)):
        raise ValueError(
            f"{name} lacks byte fallback, or has pieces that span words or unknown characters"
        )

    surface_by_id = {id_: piece.encode() for piece, id_ in pieces.items()}
    surface_by_id |= {id_: bytes([byte]) for byte, id_ in enumerate(byte_ids)}
    surfaces = [
        surface_by_id.get(id_) or processor.decode([id_]).encode() for id_ in ids
    ]
    model = PieceModel.of(
        pieces, [processor.get_score(id_) for id_ in ids], byte_ids, surfaces
    )
    if model.encode(pa.array([_PROBE_TEXT])).to_pylist() != [
        processor.encode(_PROBE_TEXT)
    ]:
        raise ValueError(f"{name} normalises text or is not a BPE model")
    return model


def encode(
    docs: DataFrame,
    model: PieceModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` per row, without BOS or EOS. Null or empty text yields an empty list."""

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": model.encode(batch["text"])}
            )

    return _sanitize_texts(docs, id_column, text_column).mapInArrow(
        encode_batches, "doc_id long, ids array<int>"
    )


def decode(
    tokens: DataFrame,
    model: PieceModel,
    *,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Decode each row's token ids, returning ``doc_id`` and the ``decoded`` text.

    A null list is treated as empty, and null or out-of-vocabulary ids are skipped. Each byte that
    is not part of a valid UTF-8 character becomes U+FFFD.
    """

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ids", _BATCH_IDS):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "decoded": model.decode(batch["ids"])}
            )

    valid_ids = F.filter(
        coalesce(quoted_col(ids_column), array()),
        lambda id_: id_.between(0, len(model.surfaces) - 1),
    )
    df = tokens.select(
        quoted_col(id_column).cast("long").alias("doc_id"),
        valid_ids.cast("array<int>").alias("ids"),
    )
    return df.mapInArrow(decode_batches, "doc_id long, decoded string")


def round_trip(
    docs: DataFrame,
    model: PieceModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode and then decode each text in one pass, returning ``doc_id``, ``ids`` and ``decoded``."""

    def round_trip_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            ids = model.encode(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "decoded": model.decode(ids)}
            )

    return _sanitize_texts(docs, id_column, text_column).mapInArrow(
        round_trip_batches, "doc_id long, ids array<int>, decoded string"
    )


def _sanitize_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return select_id_and_text(docs, id_column, text_column).withColumn(
        "text", make_valid_utf8("text")
    )
