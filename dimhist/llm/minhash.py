"""Shingling, MinHash signatures and posting list merging for one block of documents."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dimhist.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    changes,
    flatten_to_bytes,
    hash_spans,
    to_list_array,
    mix64,
    counts_to_offsets,
    concat_ranges,
    split_batches,
    find_word_spans,
)

SKETCH_SCHEMA = "doc_id long, n_shingles long, content binary, signature array<long>"
LINK_SCHEMA = "doc_id long, root long"

# A posting key stores the hash value in this many low bits and the signature coordinate above them.
_VALUE_BITS = 48
# Chunk sizes that keep the text or hashes in the CPU cache while all hash functions are applied.
_CHUNK_BYTES = 256 << 10
_CHUNK_HASHES = 64 << 10


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash parameters for near-duplicate detection."""

    shingle_words: int = 5
    percent: int = 80  # Minimum Jaccard similarity for linking two shingle sets.
    coordinates: int = 128  # Signature length.
    miss_rate: float = (
        1e-6  # Maximum false negative rate for pairs with a similarity of exactly ``percent``.
    )

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.coordinates <= 1000
        ):
            raise ValueError(
                "shingle_words must be positive, percent from 1 to 100, coordinates from 1 to 1000"
            )
        if self.least_matches() < 1:
            raise ValueError(
                f"{self.coordinates} coordinates are too few for a miss rate of {self.miss_rate}"
            )

    def least_matches(self) -> int:
        """Return the highest signature match threshold whose binomial tail is within ``miss_rate``."""
        num_hashes = self.coordinates
        similarity = self.percent / 100
        probabilities = (
            comb(num_hashes, k) * similarity**k * (1 - similarity) ** (num_hashes - k)
            for k in range(num_hashes)
        )
        return sum(tail <= self.miss_rate for tail in accumulate(probabilities))


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, along with per-text offsets."""
    data, offsets = flatten_to_bytes(pc.ascii_lower(texts))
    starts, stops, word_offsets = find_word_spans(data, offsets)
    word_counts = np.diff(word_offsets)
    # Zero-pad each text so that shingles never cross into the next text and short texts still fill a shingle.
    padded_offsets = counts_to_offsets(word_counts + shingle_size)
    padded = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = hash_spans(
        data, starts, stops
    )
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(shingle_size):
        rolling_hashes = (
            rolling_hashes * GOLDEN_RATIO_64
            + padded[shift : shift + len(rolling_hashes)]
        )

    shingle_counts = np.maximum(
        word_counts - shingle_size + 1, np.minimum(word_counts, 1)
    )
    shingles = mix64(rolling_hashes[concat_ranges(padded_offsets[:-1], shingle_counts)])
    shingle_offsets = counts_to_offsets(shingle_counts)
    for start, stop in pairwise(shingle_offsets.tolist()):
        shingles[start:stop].sort()
    is_distinct = changes(shingles)
    is_distinct[shingle_offsets[:-1][shingle_counts > 0]] = True
    return shingles[is_distinct], counts_to_offsets(is_distinct)[shingle_offsets]


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return one signature per shingle set, packing each coordinate and its minimum hash into a posting key."""
    multipliers = (
        mix64(np.arange(1, num_hashes + 1, dtype=np.uint64) * GOLDEN_RATIO_64)[:, None]
        | 1
    )
    nonempty_sets = np.flatnonzero(np.diff(offsets))
    min_hashes = np.zeros((num_hashes, len(offsets) - 1), np.uint64)
    step = max(1, _CHUNK_HASHES // max(1, len(shingles)))
    for start in range(0, num_hashes, step):
        hashes = multipliers[start : start + step] * shingles
        min_hashes[start : start + step, nonempty_sets] = np.minimum.reduceat(
            hashes, offsets[nonempty_sets], axis=1
        )
    values = (min_hashes.T & ((1 << _VALUE_BITS) - 1)).astype(np.int64, order="C")
    return values | np.arange(num_hashes) << _VALUE_BITS


def sketch(
    rule: MinHashConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the size, 128-bit digest and MinHash signature of each document's shingle set."""
    for batch in split_batches(batches, "text", _CHUNK_BYTES):
        shingles, offsets = build_shingle_sets(batch["text"], rule.shingle_words)
        prefix_sums = np.zeros((len(shingles) + 1, 2), np.uint64)
        prefix_sums[1:, 0], prefix_sums[1:, 1] = np.cumsum(shingles), np.cumsum(
            mix64(shingles)
        )
        digests = np.diff(prefix_sums[offsets], axis=0)
        row_offsets = np.arange(len(batch) + 1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "content": to_binary_array(
                    digests.view(np.uint8).ravel(), 16 * row_offsets
                ).cast(pa.binary()),
                "signature": to_list_array(
                    compute_signatures(shingles, offsets, rule.coordinates).ravel(),
                    rule.coordinates * row_offsets,
                ),
            }
        )


def link_duplicates_in_block(
    rule: MinHashConfig, min_matches: int, block: pa.Table
) -> pa.Table:
    """Return a spanning forest of the near duplicates among ``doc_id, text, prefix, label, is_leader`` rows.

    Each document's candidates come from merging the posting lists of its prefix, skipping those already
    in its connected component; rows with the same ``label`` start out connected. Long posting lists are
    never scanned: membership is read from the signature. Candidates with at least ``min_matches``
    collisions are verified on their full shingle sets. The leader is the ``root`` of its component.
    """
    block = block.sort_by([("is_leader", "descending"), ("doc_id", "ascending")])
    shingles, offsets = build_shingle_sets(block["text"], rule.shingle_words)
    signatures = compute_signatures(shingles, offsets, rule.coordinates)
    sizes = np.diff(offsets)
    _, first_indices, labels = np.unique(
        block["label"].to_numpy(), return_index=True, return_inverse=True
    )
    roots = first_indices[labels]

    for row, postings in _iter_candidates(block["prefix"].combine_chunks()):
        candidates = np.flatnonzero(
            np.bincount(postings[roots[postings] != roots[row]])
        )
        candidates = candidates[
            (signatures[candidates] == signatures[row]).sum(axis=1) >= min_matches
        ]
        if not len(candidates):
            continue
        row_shingles = shingles[offsets[row] : offsets[row + 1]]
        candidate_shingles = shingles[
            concat_ranges(offsets[candidates], sizes[candidates])
        ]
        is_shared = (
            row_shingles.take(
                np.searchsorted(row_shingles, candidate_shingles), mode="clip"
            )
            == candidate_shingles
        )
        intersection_sizes = np.add.reduceat(
            is_shared, counts_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        duplicates = candidates[
            100 * intersection_sizes
            >= rule.percent * (sizes[row] + sizes[candidates] - intersection_sizes)
        ]
        roots_to_merge = roots[np.append(duplicates, row)]
        roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        if not roots.any():
            break

    doc_ids = block["doc_id"].to_numpy()
    is_non_root = doc_ids[roots] != doc_ids
    return pa.table(
        {"doc_id": doc_ids[is_non_root], "root": doc_ids[roots][is_non_root]}
    )


def _iter_candidates(prefixes: pa.ListArray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row index with the later rows from every posting list that contains it."""
    keys = prefixes.flatten().to_numpy()
    counts = prefixes.value_lengths().to_numpy()
    order = np.argsort(keys, kind="stable")
    postings = np.repeat(np.arange(len(counts)), counts)[order]
    next_positions = np.argsort(order) + 1
    remaining_counts = np.searchsorted(keys[order], keys, "right") - next_positions
    for row, (start, stop) in enumerate(pairwise(counts_to_offsets(counts))):
        yield row, postings[
            concat_ranges(next_positions[start:stop], remaining_counts[start:stop])
        ]
