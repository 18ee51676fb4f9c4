"""Word-level multi-pattern search.

Implements Wu and Manber, "A fast algorithm for multi-pattern searching" (1994). To vectorise the scan in NumPy,
the words of many texts are split into lanes, each with its own cursor, and all cursors shift in the same step.
"""

from collections.abc import Iterator
from typing import Self

import numpy as np
import pyarrow as pa

from pulselake.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_utf8_bytes,
    combine_hashes,
    segment_offsets,
)

_WORDS_PER_LANE = 256
_SPACE = ord(" ")
# Letters, digits and non-ASCII bytes are word characters, with A-Z lowercased. All other bytes are delimiters.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()
_PREFIX_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class WordBuffer:
    """Tokenised texts stored in one contiguous buffer, with a single space after each word."""

    def __init__(self, data: bytes, starts: np.ndarray, counts: np.ndarray) -> None:
        self.spelled = data
        self.starts = starts
        self.counts = counts
        self.offsets = segment_offsets(counts)

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        data, lengths = flatten_utf8_bytes(texts)
        folded = np.frombuffer(
            np.insert(data, np.cumsum(lengths), _SPACE)
            .tobytes()
            .translate(_CASE_FOLD_TABLE),
            np.uint8,
        )
        in_word = folded != _SPACE
        follows_word = np.roll(in_word, 1)
        counts = np.diff(
            np.searchsorted(
                np.flatnonzero(in_word & ~follows_word), segment_offsets(lengths + 1)
            )
        )
        normalised = folded[in_word | follows_word]
        starts = np.concatenate(([0], np.flatnonzero(normalised == _SPACE) + 1)).astype(
            np.uint32
        )
        return cls(normalised.tobytes() + bytes(8), starts, counts)

    def __len__(self) -> int:
        return len(self.starts) - 1

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def spelling(self, position: int, count: int) -> bytes:
        return self.spelled[self.starts[position] : self.starts[position + count]]

    def block_hashes(self, positions: np.ndarray, count: int) -> np.ndarray:
        """Hash the `count` words starting at each position, using only each word's length and first eight bytes."""
        uint64_view = np.ndarray(len(self.spelled) - 7, "<u8", self.spelled, strides=1)
        hashes = np.zeros(len(positions), np.uint64)
        for offset in range(count):
            start = self.starts[positions + offset]
            length = self.starts[positions + offset + 1] - start
            hashes = combine_hashes(
                hashes,
                (uint64_view[start] & _PREFIX_BYTE_MASKS[np.minimum(length, 8)])
                * GOLDEN_RATIO_64
                + length,
            )
        return hashes


class WuManberMatcher:
    """Matcher for the patterns of `length` words that start at `pattern_starts` in `source`."""

    def __init__(
        self, source: WordBuffer, pattern_starts: np.ndarray, length: int
    ) -> None:
        self.source, self.length = source, length
        self._block = min(3, (length + 1) // 2)
        self._bits = min(24, len(pattern_starts).bit_length() + 6)
        max_offset = length - self._block
        self._shifts = np.full(
            2**self._bits, max_offset + 1, np.min_scalar_type(length)
        )
        for offset in range(max_offset + 1):
            self._shifts[self._slots(source, pattern_starts + offset)] = (
                max_offset - offset
            )
        keys = self._bucket_keys(source, pattern_starts)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._firsts = pattern_starts[order].astype(np.uint32)

    def _slots(self, words: WordBuffer, block_starts: np.ndarray) -> np.ndarray:
        return words.block_hashes(block_starts, self._block) >> np.uint64(
            64 - self._bits
        )

    def _bucket_keys(self, words: WordBuffer, positions: np.ndarray) -> np.ndarray:
        """Build sort keys that bucket patterns by their last block's slot, then order them by first-block hash."""
        suffixes = self._slots(words, positions + self.length - self._block)
        return suffixes << np.uint64(32) | words.block_hashes(
            positions, self._block
        ) >> np.uint64(32)

    def unskipped(self, words: WordBuffer) -> np.ndarray:
        """Return the candidate start positions that the shift table cannot rule out."""
        end = len(words) - self.length + 1
        cursors = np.arange(0, end, _WORDS_PER_LANE)
        lane_ends = np.minimum(cursors + _WORDS_PER_LANE, end)
        candidates = [np.empty(0, np.int64)]
        while len(cursors):
            shifts = self._shifts[
                self._slots(words, cursors + self.length - self._block)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)

    def occurrences(self, words: WordBuffer) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (match positions, source text indices) per distinct matched pattern. Matches never span texts."""
        positions = self.unskipped(words)
        positions = positions[
            words.text_of(positions) == words.text_of(positions + self.length - 1)
        ]
        keys = self._bucket_keys(words, positions)
        lows = np.searchsorted(self._keys, keys)
        highs = np.searchsorted(self._keys, keys, "right")
        positions_by_ngram: dict[tuple[bytes, int, int], list[int]] = {}
        for position, low, high in np.column_stack([positions, lows, highs])[
            lows < highs
        ].tolist():
            positions_by_ngram.setdefault(
                (words.spelling(position, self.length), low, high), []
            ).append(position)
        for (ngram, low, high), match_positions in positions_by_ngram.items():
            bucket = self._firsts[low:high].tolist()
            source_positions = [
                position
                for position in bucket
                if self.source.spelling(position, self.length) == ngram
            ]
            if source_positions:
                yield np.array(match_positions), self.source.text_of(
                    np.array(source_positions)
                )
