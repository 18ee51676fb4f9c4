"""Word shingling and the small MinHash collections used to build LSH table keys by tensored banding."""

from dataclasses import dataclass
from math import comb

import numpy as np
import pyarrow as pa

from pulselake.llm.arrays import (
    combine_hashes,
    hash_strings,
    segment_offsets,
    segment_ids,
    segment_positions,
    split_words,
)


def build_shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the set of `width`-word shingles, lowercasing ASCII letters only.

    A text with fewer than `width` words yields one shingle, and a text with no words yields none.
    """
    words = text.lower().split()
    return set(
        zip(*(words[shift:] for shift in range(min(width, len(words)))), strict=False)
    )


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's shingle set (see `build_shingle_set`) as sorted 64-bit hashes, and each set's size."""
    words, word_counts = split_words(texts)
    # Zero padding after each text keeps shingles from crossing text boundaries and fills out those of short texts.
    padded_hashes = np.zeros(len(words) + width * (len(texts) + 1), np.uint64)
    padded_hashes[np.arange(len(words)) + width * segment_ids(word_counts)] = (
        hash_strings(words)
    )
    window_hashes = padded_hashes[:-width]
    for shift in range(1, width):
        window_hashes = combine_hashes(
            window_hashes, padded_hashes[shift : shift - width]
        )
    sizes = np.maximum(word_counts - width + 1, word_counts > 0)
    text_ids = segment_ids(sizes)
    positions = segment_positions(sizes)
    offsets = segment_offsets(sizes).tolist()
    hashes = window_hashes[segment_offsets(word_counts + width)[text_ids] + positions]
    for start, end in zip(offsets, offsets[1:], strict=False):
        hashes[start:end].sort()
    is_first_occurrence = (positions == 0) | (hashes != np.roll(hashes, 1))
    return hashes[is_first_occurrence], np.bincount(
        text_ids[is_first_occurrence], minlength=len(texts)
    )


@dataclass(frozen=True)
class TensoredBands:
    """An LSH banding scheme in which each pair of MinHash `collections` forms the key of one hash table.

    The defaults give 276 tables with keys of six minhashes from 72 minhashes, where independent bands would take
    1,656. The scheme is from Andoni and Indyk, "Efficient algorithms for substring near neighbor problem" (2006).
    """

    collections: int = 24
    hashes_per_collection: int = 3
    seed: int = 0

    @property
    def tables(self) -> int:
        return comb(self.collections, 2)

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity match in fewer than two collections."""
        match_prob = similarity**self.hashes_per_collection
        return (1 - match_prob) ** (self.collections - 1) * (
            1 - match_prob + self.collections * match_prob
        )

    def half_keys(self, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return one 64-bit half key per collection, with one row per non-empty set."""
        rng = np.random.default_rng(self.seed)
        multipliers = (
            rng.integers(
                0, 2**32, (self.collections, self.hashes_per_collection), np.uint32
            )
            | 1
        )
        high_bits = (hashes >> np.uint64(32)).astype(np.uint32)
        starts = segment_offsets(sizes)[:-1][sizes > 0]
        keys = np.tile(
            np.arange(1, self.collections + 1, dtype=np.uint64)[:, None], len(starts)
        )
        for key, collection_multipliers in zip(keys, multipliers, strict=True):
            for multiplier in collection_multipliers:
                key[:] = combine_hashes(
                    key, np.minimum.reduceat(high_bits * multiplier, starts)
                )
        return keys.T.view(np.int64)
