"""A ranked byte-level vocabulary with token id decoding and batched BPE encoding of text pieces."""

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from pulselake.llm.arrays import (
    to_list_array,
    flatten_utf8_bytes,
    segment_offsets,
    segment_ids,
)

# Vectorised merging takes one pass per merge, which would be quadratic for long pieces.
_MAX_VECTORISED_PIECE_LENGTH = 48
_NO_TOKEN = 2**31 - 1


class Vocabulary:
    """A BPE vocabulary whose ids are also merge ranks. Adjacent tokens can merge if their concatenation is a token."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = ranks
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._spellings = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 2)), pa.binary()
        )
        merges = {
            ranks[token[:split_at]] << 32 | ranks[token[split_at:]]: rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }
        self._pairs = pd.Index(list(merges), np.int64)
        self._merged = np.array([*merges.values(), _NO_TOKEN], np.int64)

    def spell(self, ids: np.ndarray, token_counts: np.ndarray) -> pa.BinaryArray:
        """Decode each sequence of 32-bit `ids` to bytes, or to null if it contains an out-of-vocabulary id."""
        # Viewed as unsigned, negative ids are clipped to the trailing null entry, just like ids that are too large.
        tokens = self._spellings.take(
            np.minimum(ids.view(np.uint32), len(self._spellings) - 1)
        )
        return pc.binary_join(to_list_array(tokens, token_counts), b"")

    def merge_all(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Encode a batch of pieces, with the same result as calling `merge` on each."""
        is_long = pc.binary_length(pieces).to_numpy() > _MAX_VECTORISED_PIECE_LENGTH
        short_ids = self._merge_in_lockstep(pieces.filter(~is_long))
        long_ids = pa.array(
            [self.merge(piece) for piece in pieces.filter(is_long).to_pylist()],
            short_ids.type,
        )
        input_order = (
            np.where(is_long, len(short_ids) + np.cumsum(is_long), np.cumsum(~is_long))
            - 1
        )
        return pa.concat_arrays([short_ids, long_ids]).take(input_order)

    def merge(self, piece: bytes) -> list[int]:
        """Encode one piece with standard BPE: merge the lowest-ranked, leftmost pair until no merges remain."""
        ranks, size = self.ranks, len(piece)
        ends = list(range(1, size + 2))
        starts = list(range(-1, size))
        heap = [
            (ranks[piece[i : i + 2]], i, i + 2)
            for i in range(size - 1)
            if piece[i : i + 2] in ranks
        ]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if middle and ends[middle] == end:
                ends[start], ends[middle], starts[end] = end, 0, start
                for pair_start, pair_end in (starts[start], end), (start, ends[end]):
                    if (
                        pair_start >= 0
                        and pair_end <= size
                        and piece[pair_start:pair_end] in ranks
                    ):
                        heapq.heappush(
                            heap,
                            (ranks[piece[pair_start:pair_end]], pair_start, pair_end),
                        )
        return [
            ranks[piece[start : ends[start]]] for start in range(size) if ends[start]
        ]

    def _merge_in_lockstep(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Run vectorised BPE, applying one merge per pass to every unfinished piece.

        All pieces share one doubly linked list, with a sentinel on either side of each piece.
        """
        data, lengths = flatten_utf8_bytes(pieces)
        sentinels = segment_offsets(lengths + 1)
        positions = np.arange(sentinels[-1] + 1)
        ids = np.full(len(positions), _NO_TOKEN, np.int64)
        ids[np.arange(len(data)) + segment_ids(lengths) + 1] = self.byte_ids[data]
        prev_pos = np.roll(positions, 1)
        next_pos = np.roll(positions, -1)

        def get_merge_candidates(left: np.ndarray) -> np.ndarray:
            """Pack each pair's merge rank (high bits) and position (low bits), so the minimum is the next merge."""
            return (
                self._merged[
                    self._pairs.get_indexer(ids[left] << 32 | ids[next_pos[left]])
                ]
                << 32
                | left
            )

        candidates = get_merge_candidates(positions)
        active_spans = np.column_stack([sentinels[:-1], sentinels[1:]])
        while len(active_spans):
            best_merges = np.minimum.reduceat(candidates, active_spans.ravel())[::2]
            mergeable = np.flatnonzero(best_merges >> 32 != _NO_TOKEN)
            active_spans = active_spans.take(mergeable, axis=0)
            best_merges = best_merges[mergeable]
            left = best_merges & 0xFFFFFFFF
            right = next_pos[left]
            ids[left], ids[right], candidates[right] = (
                best_merges >> 32,
                _NO_TOKEN,
                _NO_TOKEN << 32,
            )
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for changed in left, prev_pos[left]:
                candidates[changed] = get_merge_candidates(changed)
        remaining = np.flatnonzero(ids != _NO_TOKEN)
        return to_list_array(
            ids[remaining].astype(np.int32),
            np.diff(np.searchsorted(remaining, sentinels)),
        )
