"""Vectorised word splitting and hashing on flat arrays with one segment per text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# 2**64 divided by the golden ratio: the usual multiplier for multiplicative hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the position of each element within its segment."""
    offsets = segment_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros(len(lengths))
    non_empty_mask = lengths > 0
    sums[non_empty_mask] = np.add.reduceat(
        values, segment_offsets(lengths)[:-1][non_empty_mask], dtype=np.float64
    )
    return sums


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Convert flat values to an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(
        pa.array(segment_offsets(lengths), pa.int32()), values
    )


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Wrap byte segments in an Arrow binary array without copying the data."""
    offsets = segment_offsets(lengths).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def gather_segments(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Concatenate the segments of `values` defined by `starts` and `lengths`."""
    offsets = segment_offsets(lengths)
    return values[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)]


def flatten_int_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened integers, with null elements replaced by -1, and the length of each list."""
    return (
        lists.flatten().fill_null(-1).to_numpy(),
        pc.list_value_length(lists).fill_null(0).to_numpy(),
    )


def flatten_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes of all texts, and the byte length of each text."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offset_dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(
        offsets_buffer, offset_dtype, texts.offset + len(texts) + 1
    )[texts.offset :]
    return np.frombuffer(data_buffer or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ], np.diff(offsets)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z, split on ASCII whitespace, and return the flattened words and each text's word count."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), pc.list_value_length(word_lists).fill_null(
        0
    ).to_numpy().astype(np.int64)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, hashing each distinct value only once."""
    encoded = strings.dictionary_encode()
    distinct_values = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_values), np.uint64, len(distinct_values)
    )[encoded.indices.to_numpy()]


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two arrays of 64-bit hashes element-wise into order-sensitive hashes."""
    return (
        (left ^ (left >> np.uint64(29))) * GOLDEN_RATIO_64 + right
    ) * GOLDEN_RATIO_64
