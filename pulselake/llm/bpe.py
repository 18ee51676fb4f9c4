"""Byte-level BPE as a monoid: a string is encoded by encoding its two halves and joining the results.

Why a join can terminate early: BPE always applies the lowest-ranked, leftmost merge. For any two adjacent tokens,
encoding the whole string applies the same merges to their bytes as encoding the pair alone. A token sequence is
therefore a valid encoding if and only if every adjacent pair is. If re-encoding a window around the split point
leaves its first and last tokens unchanged, every adjacent pair in the joined sequence also occurs in a valid
encoding (the left half, the window or the right half), so no token outside the window can change.

The reduction trees for all texts in a batch are processed together, level by level. Duplicate words, halves and
windows are encoded once per batch, and nothing is cached across batches.
"""

import base64
import os
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_utf8_bytes,
    segment_offsets,
    segment_positions,
    gather_segments,
    flatten_int_lists,
)
from pulselake.llm.batches import annotate, iter_slices, sanitise_text
from pulselake.llm.vocabulary import Vocabulary

# The pre-tokenisation pattern used to train the published byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# Lookup table indexed by byte value: True if the byte may start a UTF-8 whitespace character.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

_TEXT_BYTES_PER_BATCH = 2**23 + 2**20
_PIECE_BYTES_PER_BATCH = 2**19
_IDS_PER_LEAF = 512


def _map_distinct(func: Callable[[pa.Array], pa.Array], values: pa.Array) -> pa.Array:
    """Return `func(values)`, evaluating each distinct value only once."""
    dict_encoded = values.dictionary_encode()
    return func(dict_encoded.dictionary).take(dict_encoded.indices)


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray | pa.Array) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive `offsets`."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _split_segments(
    lengths: np.ndarray, max_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split segments into chunks of up to `max_size`. Return chunk lengths and chunks per segment (at least one)."""
    chunk_counts = np.maximum(-(-lengths // max_size), 1)
    return (
        np.minimum(
            np.repeat(lengths, chunk_counts)
            - max_size * segment_positions(chunk_counts),
            max_size,
        ),
        chunk_counts,
    )


class Tokenizer:
    """A BPE tokenizer with a ranked vocabulary and a pre-tokenisation pattern. Tokens never cross piece boundaries."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.vocabulary = Vocabulary(ranks)
        self._pattern = regex.compile(pattern)

    @classmethod
    def from_file(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Load a file with one base64 token and rank per line (default: the multilingual ranks in `$TOKENIZER_DIR`)."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS), "rb"
        ) as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode a single text to token ids. `encode_all` is much faster for multiple texts."""
        return self.encode_all(pa.array([text], pa.string())).flatten().to_numpy()

    def decode(self, ids: Sequence[int]) -> bytes | None:
        """Decode token ids to bytes, or return None if any id is not in the vocabulary."""
        return self.decode_all(pa.array([ids], pa.list_(pa.int32())))[0].as_py()

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of texts, returning one list of token ids per text."""
        data, lengths = flatten_utf8_bytes(texts)
        is_boundary = self._sure_edges(data)
        text_offsets = segment_offsets(lengths)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, np.diff(word_offsets)).view(pa.string())
        return _concat_lists(
            _map_distinct(self._encode_words, words),
            np.searchsorted(word_offsets, text_offsets),
        )

    def decode_all(self, id_lists: pa.Array) -> pa.BinaryArray:
        """Decode each list of token ids to bytes by pairwise tree reduction. A list with an unknown id gives null."""
        ids, counts = flatten_int_lists(id_lists)
        leaf_sizes, counts = _split_segments(counts, _IDS_PER_LEAF)
        nodes = self.vocabulary.spell(ids, leaf_sizes)
        while len(nodes) > len(id_lists):
            child_counts, counts = _split_segments(counts, 2)
            nodes = pc.binary_join(to_list_array(nodes, child_counts), b"")
        return nodes

    def _sure_edges(self, data: np.ndarray) -> np.ndarray:
        """Return a mask over byte offsets (including the end) of piece boundaries known without running the regex.

        With `SPLIT_PATTERN`, a piece starts at the last space before a word. For other patterns the mask is all False.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._pattern.pattern == SPLIT_PATTERN:
            space_positions = np.flatnonzero(data[:-1] == ord(" "))
            is_boundary[space_positions] = ~_MAY_START_SPACE[data[space_positions + 1]]
        return is_boundary

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        encoded = [pa.array([], pa.list_(pa.int32()))]
        for batch_slice in iter_slices(words, _PIECE_BYTES_PER_BATCH):
            matches = (
                self._pattern.findall(word, concurrent=False)
                for word in words[batch_slice].to_numpy(False)
            )
            pieces = pa.array(matches, pa.list_(pa.binary()))
            encoded.append(
                _concat_lists(
                    _map_distinct(self._encode_pieces, pieces.values), pieces.offsets
                )
            )
        return pa.concat_arrays(encoded)

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Encode each piece. A piece found in the vocabulary maps to that token, even if no merges produce it."""
        direct_ids = pa.array(
            map(self.vocabulary.ranks.get, pieces.to_numpy(False)), pa.int32()
        )
        merged_ids = self._reduce(pc.if_else(direct_ids.is_null(), pieces, b""))
        candidates = pa.concat_arrays(
            [
                to_list_array(direct_ids.fill_null(0), np.ones(len(pieces), int)),
                merged_ids,
            ]
        )
        return candidates.take(
            np.arange(len(pieces)) + len(pieces) * direct_ids.is_null().to_numpy(False)
        )

    def _reduce(self, strings: pa.BinaryArray) -> pa.ListArray:
        data, lengths = flatten_utf8_bytes(strings)
        if lengths.max(initial=0) < 2:
            return to_list_array(self.vocabulary.byte_ids[data], lengths)
        halves = to_binary_array(
            data, np.column_stack([lengths // 2, lengths - lengths // 2]).ravel()
        )
        return self.join(_map_distinct(self._reduce, halves))

    def join(self, halves: pa.ListArray) -> pa.ListArray:
        """Combine each pair of encodings into the encoding of their concatenation. Associative, with identity `[]`."""
        ids, counts = flatten_int_lists(halves)
        sizes = counts.reshape(-1, 2).T
        split_points = segment_offsets(counts)[1::2]
        lookbehind, lookahead = extents = np.tile(
            np.minimum(sizes.min(axis=0), 1), (2, 1)
        )
        buffers = [ids]
        window_starts = np.zeros_like(split_points)
        window_sizes = np.zeros_like(split_points)
        pending = np.flatnonzero(lookbehind)
        while len(pending):
            start = split_points[pending] - lookbehind[pending]
            width = lookbehind[pending] + lookahead[pending]
            windows = self.vocabulary.spell(gather_segments(ids, start, width), width)
            merged, lengths = flatten_int_lists(
                _map_distinct(self.vocabulary.merge_all, windows)
            )
            offsets = segment_offsets(lengths)
            window_starts[pending], window_sizes[pending] = (
                sum(map(len, buffers)) + offsets[:-1],
                lengths,
            )
            buffers.append(merged)
            changed = np.stack(
                [
                    merged[offsets[:-1]] != ids[start],
                    merged[offsets[1:] - 1] != ids[start + width - 1],
                ]
            )
            extents[:, pending] = np.minimum(
                extents[:, pending] * (1 + changed), sizes[:, pending]
            )
            pending = pending[lookbehind[pending] + lookahead[pending] > width]
        span_starts = np.column_stack(
            [split_points - sizes[0], window_starts, split_points + lookahead]
        )
        span_sizes = np.column_stack(
            [sizes[0] - lookbehind, window_sizes, sizes[1] - lookahead]
        )
        return to_list_array(
            gather_segments(
                np.concatenate(buffers), span_starts.ravel(), span_sizes.ravel()
            ),
            span_sizes.sum(axis=1),
        )


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    text: str = "text",
    with_decoded: bool = False
) -> DataFrame:
    """Add a `token_ids` column with the encoding of the full text, without special tokens.

    If `with_decoded` is set, also add the round-tripped bytes as `decoded`, avoiding a second pass through Python.
    Null or empty text produces no tokens. Rows are encoded independently, so duplicates and null ids pass through.
    Existing columns are preserved unless they share a name with an output column.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batch(texts: pa.Array) -> list:
        ids = tokenizer_bc.value.encode_all(texts)
        return [ids, tokenizer_bc.value.decode_all(ids)] if with_decoded else [ids]

    output_columns = {"token_ids": "array<int>"} | (
        {"decoded": "binary"} if with_decoded else {}
    )
    return annotate(
        docs, sanitise_text(text), output_columns, encode_batch, _TEXT_BYTES_PER_BATCH
    )


def decode(df: DataFrame, tokenizer: Tokenizer, *, ids: str = "token_ids") -> DataFrame:
    """Add or replace a `decoded` column with the bytes for each list of token ids.

    A null or empty list decodes to empty bytes. A list containing a null or unknown id decodes to null.
    """
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(tokenizer)
    id_lists = F.coalesce(
        F.col(ids).try_cast("array<int>"), F.array().cast("array<int>")
    )
    return annotate(
        df,
        id_lists,
        {"decoded": "binary"},
        lambda batch: [tokenizer_bc.value.decode_all(batch)],
    )
