"""A SentencePiece BPE vocabulary with batch encoding and decoding."""

import heapq
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from dimhist.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
)

# SentencePiece represents a space with this character.
SPACE_MARK = "▁"

_NO_MERGE = (1 << 30) - 1
_DELETED_ID = -1
# Each vectorized round applies one merge per word, so longer words, such as separator lines, use a heap.
_MAX_VECTORIZED_WORD_LENGTH = 256
# Invalid UTF-8 bytes are first decoded to these surrogates, then each is mapped to a replacement character.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


@dataclass(frozen=True)
class PieceModel:
    """An array-backed BPE vocabulary. Pairs of token ids are keyed by ``left << 32 | right``."""

    surfaces: pa.Array  # The bytes that each id decodes to.
    opens_word: np.ndarray  # Whether each id is a normal piece with a leading space.
    byte_ids: np.ndarray  # Byte-fallback ids for out-of-vocabulary characters.
    character_ids: (
        np.ndarray
    )  # The id of each code point, or -1; the last entry covers all higher code points.
    neighbours: pd.Index  # Character pairs that are adjacent in at least one piece.
    pairs: pd.Index  # Mergeable pairs of pieces.
    ranks: (
        np.ndarray
    )  # Merge rank per pair, lowest first; equal scores tie. The last entry is the no-merge sentinel.
    merged: np.ndarray  # The merged token id for each pair.

    @classmethod
    def of(
        cls,
        pieces: dict[str, int],
        scores: list[float],
        byte_ids: list[int],
        surfaces: list[bytes],
    ):
        """Build a model from the ids of the normal pieces (written with plain spaces) and lists covering all ids."""
        characters = {
            ord(piece): id_ for piece, id_ in pieces.items() if len(piece) == 1
        }
        character_ids = np.full(max(characters) + 2, -1, np.int32)
        character_ids[list(characters)] = list(characters.values())
        neighbours = {
            pieces[left] << 32 | pieces[right]
            for piece in pieces
            for left, right in pairwise(piece)
        }
        merges = {
            pieces[piece[:split]] << 32 | pieces[piece[split:]]: id_
            for piece, id_ in pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in pieces and piece[split:] in pieces
        }
        merged = np.array(list(merges.values()), np.int64)
        ranks = np.unique(np.negative(scores), return_inverse=True)[1]
        return cls(
            surfaces=pa.array(surfaces, pa.large_binary()),
            opens_word=np.isin(
                range(len(scores)),
                [id_ for piece, id_ in pieces.items() if piece[0] == " "],
            ),
            byte_ids=np.array(byte_ids, np.int64),
            character_ids=character_ids,
            neighbours=pd.Index(sorted(neighbours)),
            pairs=pd.Index(list(merges)),
            ranks=np.append(ranks[merged], _NO_MERGE),
            merged=merged,
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids. Each distinct word in the batch is encoded only once."""
        data, offsets = flatten_to_bytes(pc.replace_substring(texts, SPACE_MARK, " "))
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], 0x20)
        offsets = offsets + counts_to_offsets(is_nonempty)
        is_boundary = np.append(data == 0x20, True)
        is_boundary[1:] &= data != 0x20
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, word_offsets = self._encode_words(*flatten_to_bytes(words.dictionary))
        word_indices = words.indices.to_numpy()
        counts = np.diff(word_offsets)[word_indices]
        text_offsets = counts_to_offsets(counts)[np.searchsorted(boundaries, offsets)]
        return to_list_array(
            ids[concat_ranges(word_offsets[word_indices], counts)], text_offsets
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().to_numpy()
        counts = id_lists.value_lengths().to_numpy()
        data, byte_offsets = flatten_to_bytes(self.surfaces.take(ids))
        id_offsets = counts_to_offsets(counts)
        offsets = byte_offsets[id_offsets]
        has_leading_space = counts > 0
        has_leading_space[has_leading_space] = self.opens_word[
            ids[id_offsets[:-1][has_leading_space]]
        ]
        texts = to_binary_array(
            np.delete(data, offsets[:-1][has_leading_space]),
            offsets - counts_to_offsets(has_leading_space),
        )
        if np.diff(byte_offsets).all() and _is_utf8(texts):
            return texts.view(pa.large_string()).cast(pa.string())
        return pa.array(map(self._decode_irregular, id_lists.to_pylist()), pa.string())

    def _decode_irregular(self, ids: list[int]) -> str:
        """Decode ids containing control pieces or invalid UTF-8, which ``encode`` never produces."""
        surfaces = self.surfaces.take(pa.array(ids, pa.int32())).to_pylist()
        first = next((index for index, surface in enumerate(surfaces) if surface), None)
        if first is not None and self.opens_word[ids[first]]:
            surfaces[first] = surfaces[first][1:]
        runs = (
            b"".join(run).decode(errors="surrogateescape")
            for _, run in groupby(surfaces, bool)
        )
        return "".join(runs).translate(_INVALID_BYTE_REPLACEMENTS)

    def _encode_words(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        is_lead_byte = data & 0xC0 != 0x80
        char_ids = self.character_ids.take(code_points, mode="clip")[
            np.cumsum(is_lead_byte) - 1
        ]
        is_symbol = is_lead_byte | (char_ids < 0)
        symbols = np.where(char_ids < 0, self.byte_ids[data], char_ids)[is_symbol]
        offsets = counts_to_offsets(is_symbol)[offsets]

        # Also split words between characters that are never adjacent in a piece, since no merge can span them.
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            self.neighbours.get_indexer(symbols[:-1] << 32 | symbols[1:]) < 0
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        is_short = lengths <= _MAX_VECTORIZED_WORD_LENGTH
        self._merge_in_rounds(symbols, starts[is_short], lengths[is_short])
        for start, length in zip(starts[~is_short], lengths[~is_short]):
            symbols[start : start + length] = self._merge_from_heap(
                symbols[start : start + length].tolist()
            )
        keep_mask = symbols != _DELETED_ID
        return (
            symbols[keep_mask].astype(np.int32),
            counts_to_offsets(keep_mask)[offsets],
        )

    def _merge_in_rounds(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply BPE merges in place. Each vectorized round merges the leftmost lowest-rank pair of every word.

        ``positions`` indexes the active symbols, and ``pair_ids`` the pair each forms with the next. Both
        are compacted after each round to remove merged symbols and finished words.
        """
        positions = concat_ranges(starts, lengths)
        offsets = counts_to_offsets(lengths)
        pair_ids = np.empty(len(positions), np.int64)
        stale = np.arange(len(positions))
        while len(positions):
            next_positions = positions.take(stale + 1, mode="clip")
            pair_ids[stale] = self.pairs.get_indexer(
                symbols[positions[stale]] << 32 | symbols[next_positions]
            )
            pair_ids[offsets[1:] - 1] = -1
            best = np.minimum.reduceat(
                self.ranks[pair_ids] << 32 | np.arange(len(pair_ids)), offsets[:-1]
            )
            can_merge = best >> 32 != _NO_MERGE
            merge_idx = best[can_merge] & 0xFFFFFFFF
            symbols[positions[merge_idx]], symbols[positions[merge_idx + 1]] = (
                self.merged[pair_ids[merge_idx]],
                _DELETED_ID,
            )

            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[merge_idx + 1] = False
            idx_in_word = merge_idx - offsets[:-1][can_merge]
            positions = positions[keep_mask]
            pair_ids = pair_ids[keep_mask]
            lengths = lengths[can_merge] - 1
            offsets = counts_to_offsets(lengths)
            merge_idx = offsets[:-1] + idx_in_word
            stale = np.concatenate([merge_idx, merge_idx[idx_in_word > 0] - 1])

    def _merge_from_heap(self, word: list[int]) -> list[int]:
        """Apply the same merges as ``_merge_in_rounds`` to one long word, using a heap in ``O(n log n)``."""
        end = len(word)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = []

        def push_candidate(pos: int) -> None:
            if (
                pos >= 0
                and next_pos[pos] < end
                and (key := word[pos] << 32 | word[next_pos[pos]]) in self.pairs
            ):
                pair_id = self.pairs.get_loc(key)
                heapq.heappush(
                    heap,
                    (int(self.ranks[pair_id]), pos, key, int(self.merged[pair_id])),
                )

        for pos in range(end):
            push_candidate(pos)
        while heap:
            _, pos, key, merged_id = heapq.heappop(heap)
            right = next_pos[pos]
            if right < end and key == word[pos] << 32 | word[right]:
                word[pos], word[right] = merged_id, _DELETED_ID
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return word


def _is_utf8(texts: pa.Array) -> bool:
    try:
        texts.view(pa.large_string()).validate(full=True)
    except pa.ArrowInvalid:
        return False
    return True
