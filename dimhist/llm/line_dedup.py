"""Line deduplication that scans sorted line hashes and produces keep bitmaps.

Only 128-bit hashes are shuffled. They are range-partitioned by hash and document, so a line that occurs
in every document is spread over many tasks, and sorted by hash, document and position. Each task streams
through its range: the first row of a run is the line's first occurrence, and each change of document
marks another document containing it. The first and last runs of a batch may cross batch boundaries, so
only those are resolved afterwards by an aggregation.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    expr,
    flatten,
    lit,
    octet_length,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from dimhist.llm.arrays import (
    changes,
    flatten_to_bytes,
    hash_spans,
    concat_ranges,
    find_run_starts,
    split_batches,
)
from dimhist.llm.frames import (
    attach,
    pack_input_columns,
    quoted_col,
    text_or_empty,
    select_id_and_text,
    unpack_input_columns,
)
from dimhist.sources.scratch import discard, materialize, replace_materialized

_WHITE_SPACE = " \t\n\v\f\r"
_BATCH_BYTES = 1 << 20
_HASH_COLUMNS = ["high", "low"]
_OCCURRENCE_SCHEMA = "high long, low long, doc_id long, text_hash long, position int"


def build_keep_bitmaps(
    docs_df: DataFrame,
    min_documents: int = 2,
    keep_first: bool = True,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the keep bitmap ``flips`` for each document with lines to drop.

    Lines are split on ``\\n`` and compared after trimming ASCII whitespace and lowercasing A-Z.
    A line that occurs in at least ``min_documents`` documents is dropped everywhere, except that
    ``keep_first`` retains its first occurrence in the document with the smallest id. Blank lines
    are always kept. Rows with the same id, including null, count as one document, and
    ``text_hash`` distinguishes their texts.

    A bitmap is run-length encoded as the zero-based positions where it flips, starting from "keep":
    ``[2, 5]`` drops lines 2, 3 and 4.
    """
    texts_df = select_id_and_text(docs_df, id_column, text_column).withColumn(
        "text_hash", xxhash64("text")
    )
    hashes_df = materialize(texts_df.mapInArrow(_hash_lines, _OCCURRENCE_SCHEMA))
    sorted_df = hashes_df.repartitionByRange(
        *_HASH_COLUMNS, "doc_id"
    ).sortWithinPartitions(*hashes_df.columns)
    scan_runs = partial(_scan_duplicate_runs, min_documents, keep_first)
    flagged_df = replace_materialized(
        hashes_df,
        sorted_df.mapInArrow(
            scan_runs, f"{_OCCURRENCE_SCHEMA}, new_document boolean, at_edge boolean"
        ),
    )

    occurrence_key = struct("doc_id", "text_hash", "position")
    boundary_df = flagged_df.where("at_edge")
    run_stats_df = boundary_df.groupBy(*_HASH_COLUMNS).agg(
        count_if("new_document").alias("documents"),
        F.min(occurrence_key).alias("first"),
    )
    frequent_df = materialize(run_stats_df.where(col("documents") >= min_documents))
    boundary_duplicates_df = attach(boundary_df, frequent_df, _HASH_COLUMNS)
    if keep_first:
        boundary_duplicates_df = boundary_duplicates_df.where(
            occurrence_key != col("first")
        )

    duplicates_df = flagged_df.where("NOT at_edge").unionByName(
        boundary_duplicates_df.select(*flagged_df.columns)
    )
    drop_positions_df = duplicates_df.groupBy("doc_id", "text_hash").agg(
        collect_set("position").alias("lost")
    )
    next_positions = transform("lost", lambda position: position + 1)
    flips = sort_array(
        concat(
            array_except("lost", next_positions), array_except(next_positions, "lost")
        )
    )
    bitmaps_df = materialize(
        drop_positions_df.select("doc_id", "text_hash", flips.alias("flips"))
    )
    discard(flagged_df, frequent_df)
    return bitmaps_df


def apply_bitmaps(
    docs_df: DataFrame,
    bitmaps_df: DataFrame,
    *,
    counts: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return every row of ``docs_df`` with its lines filtered by its bitmap and rejoined with ``\\n``.

    A null or empty text counts as one blank line and is unchanged; a text with all its lines dropped
    becomes empty. Other columns are unchanged, except that ``counts`` sets ``n_lines`` (before
    dropping) and ``n_dropped``.
    """
    join_keys = {
        "doc_id": quoted_col(id_column).cast("long"),
        "text_hash": xxhash64(text_or_empty(text_column)),
    }
    text = col("carried")[text_column]
    df = attach(
        pack_input_columns(docs_df, **join_keys), bitmaps_df, list(join_keys), "left"
    )
    # These three columns are null without a bitmap, which avoids splitting texts that keep all their lines.
    df = df.withColumn("lines", when(col("flips").isNotNull(), split(text, "\n")))
    df = df.withColumn(
        "bounds", expr("concat(array(0), flips, array(array_size(lines)))")
    )
    df = df.withColumn("kept", _select_kept_lines(col("lines"), col("bounds")))
    outputs = {text_column: coalesce(array_join("kept", "\n"), text)}
    if counts:
        newline_count = octet_length(text) - octet_length(replace(text, lit("\n")))
        outputs["n_lines"] = coalesce(newline_count, lit(0)).cast("long") + 1
        outputs["n_dropped"] = coalesce(
            array_size("lines") - array_size("kept"), lit(0)
        ).cast("long")
    return unpack_input_columns(df, outputs)


def _select_kept_lines(lines: Column, bounds: Column) -> Column:
    kept_run_indices = sequence(lit(0), array_size(bounds) - 2, lit(2))
    return flatten(
        transform(
            kept_run_indices,
            lambda i: F.slice(lines, bounds[i] + 1, bounds[i + 1] - bounds[i]),
        )
    )


def _hash_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        lines = pc.split_pattern(pc.ascii_lower(batch["text"]), "\n")
        data, offsets = flatten_to_bytes(pc.ascii_trim(lines.flatten(), _WHITE_SPACE))
        high, low = (
            hash_spans(data, offsets[:-1], offsets[1:], seed).view(np.int64)
            for seed in (1, 2)
        )
        parent_indices = lines.value_parent_indices()
        occurrences = {
            "high": high,
            "low": low,
            "doc_id": batch["doc_id"].take(parent_indices),
            "text_hash": batch["text_hash"].take(parent_indices),
            "position": concat_ranges(0, lines.value_lengths().to_numpy()).astype(
                np.int32
            ),
        }
        yield pa.record_batch(occurrences).filter(np.diff(offsets) > 0)


def _scan_duplicate_runs(
    min_documents: int, keep_first: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the occurrences to drop and all rows of boundary runs (``at_edge``), keeping only one row of state."""
    previous_key = None
    for batch in filter(len, batches):
        high, low, text_hash, position = (
            batch[name].to_numpy() for name in (*_HASH_COLUMNS, "text_hash", "position")
        )
        doc_key = batch["doc_id"].fill_null(0).to_numpy(), np.asarray(
            batch["doc_id"].is_null()
        )
        is_new_document = changes(high, low, *doc_key)
        is_new_document[0] = previous_key != [
            values[0] for values in (high, low, *doc_key)
        ]
        previous_key = [values[-1] for values in (high, low, *doc_key)]

        run_starts = find_run_starts(high, low)
        run_ids = np.repeat(
            np.arange(len(run_starts)), np.diff(run_starts, append=len(batch))
        )
        drop_mask = (
            np.add.reduceat(is_new_document, run_starts, dtype=np.int64)[run_ids]
            >= min_documents
        )
        if keep_first:
            occurrence_ids = np.cumsum(changes(*doc_key, text_hash, position))
            drop_mask &= occurrence_ids != occurrence_ids[run_starts][run_ids]
        is_boundary = (run_ids == 0) | (run_ids == run_ids[-1])
        flagged_batch = batch.append_column("new_document", pa.array(is_new_document))
        yield flagged_batch.append_column("at_edge", pa.array(is_boundary)).filter(
            drop_mask | is_boundary
        )
