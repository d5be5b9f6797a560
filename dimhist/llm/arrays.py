"""Flat numpy views of Arrow columns, for the code that runs inside tasks.

A column of texts or lists is held as one array of values and an array of ``offsets``: row ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_chunk_slices(column: pa.Array, limit: int) -> Iterator[slice]:
    """Consecutive slices of a text or list column, each of about ``limit`` bytes or elements.

    Working on one at a time bounds a task's memory by ``limit`` plus its longest row.
    """
    is_list = pa.types.is_list(column.type) or pa.types.is_large_list(column.type)
    sizes = (
        (pc.list_value_length if is_list else pc.binary_length)(column)
        .fill_null(0)
        .to_numpy()
    )
    starts = find_run_starts(counts_to_offsets(sizes + 1)[:-1] // limit)
    return (slice(start, stop) for start, stop in pairwise([*starts, len(column)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """The batches, cut into the ``portions`` of one of their columns."""
    return (
        batch[part]
        for batch in batches
        for part in iter_chunk_slices(batch[column], limit)
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """The offsets of rows with the given lengths."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for ``count`` steps, for every start and count in turn."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs from the one before it."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where the runs of equal rows begin."""
    return np.flatnonzero(changes(*columns))


def flatten_to_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of the texts and their offsets. Null is an empty text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``, without a copy."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def find_word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the words, parted by ASCII white space, start and stop, and each text's offset among them."""
    inside = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_edge = np.append(changes(inside), True)
    is_edge[offsets] = True
    edges = np.flatnonzero(is_edge)
    words = np.flatnonzero(inside[edges[:-1]])
    starts = edges[words]
    return starts, edges[words + 1], np.searchsorted(starts, offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_spans(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, seed: int = 1
) -> np.ndarray:
    """A 64-bit hash of each ``data[start:stop]``, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight_from = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = stops - starts
    counts = np.maximum((lengths + 7) >> 3, 1)
    step = concat_ranges(0, counts)
    at = np.repeat(starts, counts) + 8 * step
    blocks = (
        eight_from[at] & _LOW_BYTE_MASKS[np.minimum(np.repeat(stops, counts) - at, 8)]
    )
    step_keys = mix64(
        np.arange(counts.max(initial=0), dtype=np.uint64) * GOLDEN_RATIO_64
        + np.uint64(seed)
    )
    sums = np.add.reduceat(
        mix64(blocks ^ step_keys[step]), counts_to_offsets(counts)[:-1]
    )
    return mix64(sums + lengths.astype(np.uint64))
