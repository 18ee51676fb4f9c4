"""Document quality scoring with a conditional random field (CRF) that labels each line as good or bad.

A line's features are surface metrics, such as its ratio of symbols or repeated words, plus the same metrics for
the previous and next lines. No word list is used, so one model works for all languages.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulselake.llm.arrays import (
    to_list_array,
    flatten_utf8_bytes,
    combine_hashes,
    hash_strings,
    segment_offsets,
    segment_ids,
    segment_positions,
    split_words,
    segment_sums,
)
from pulselake.llm.batches import annotate, sanitise_text
from pulselake.llm.crf import ChainModel
from pulselake.operators.joins import lookup_join
from pulselake.storage.scratch import staged

_NUM_LINE_METRICS = 14
# Each metric is quantised into this many levels. An extra level marks a missing neighbour at a text boundary.
_NUM_LEVELS = 16
_NUM_FEATURES = 3 * _NUM_LINE_METRICS * (_NUM_LEVELS + 1)
_DOCUMENTS_PER_CHAIN = 4

_LOWER, _UPPER, _DIGIT, _BLANK, _STOP, _PAUSE, _SYMBOL = _KINDS = range(7)


def _kind(byte: int) -> int:
    character = chr(byte)
    if byte > 127 or character.islower():
        return _LOWER
    if character.isalnum():
        return _DIGIT if character.isdigit() else _UPPER
    if character.isspace():
        return _BLANK
    return (
        _STOP if character in ".?!" else _PAUSE if character in ",;:'\"()-" else _SYMBOL
    )


_BYTE_CLASS_TABLE = bytes(map(_kind, range(256)))


def _flag_duplicates(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that duplicate an earlier element in the same group."""
    keys = combine_hashes(hashes, group_ids.astype(np.uint64))
    order = np.argsort(keys)
    run_starts = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    is_duplicate = np.ones(len(keys), bool)
    is_duplicate[np.minimum.reduceat(order, run_starts)] = False
    return is_duplicate


def _quantise_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Quantise a ratio, reserving level 0 for zero. The square root gives small ratios finer resolution."""
    return np.ceil(np.sqrt(numerator / np.maximum(denominator, 1)) * (_NUM_LEVELS - 1))


def compute_line_metrics(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the quantised metrics (one row per line), the line lengths in characters, and each text's line count."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(line_lists.flatten())
    line_counts = pc.list_value_length(line_lists).to_numpy()
    data, n_bytes = flatten_utf8_bytes(lines)
    byte_classes = np.frombuffer(
        (data.tobytes() + b" ").translate(_BYTE_CLASS_TABLE), np.uint8
    )
    flat_indices = (
        np.repeat(np.arange(len(lines)) * len(_KINDS), n_bytes) + byte_classes[:-1]
    )
    class_counts = np.bincount(
        flat_indices, minlength=len(lines) * len(_KINDS)
    ).reshape(-1, len(_KINDS))
    line_offsets = segment_offsets(n_bytes)

    words, n_words = split_words(lines)
    word_hashes = hash_strings(words)
    line_ids = segment_ids(n_words)
    text_ids = segment_ids(line_counts)
    prev_hashes = np.where(
        segment_positions(n_words) > 0, np.roll(word_hashes, 1), np.uint64(0)
    )
    word_masks = (
        pc.binary_length(words).to_numpy() <= 3,
        word_hashes == prev_hashes,
        _flag_duplicates(word_hashes, line_ids),
        _flag_duplicates(combine_hashes(prev_hashes, word_hashes), text_ids[line_ids]),
    )
    levels = [
        np.log2(n_bytes + 1),
        n_bytes / np.maximum(n_words, 1),
        np.where(n_bytes > 0, byte_classes[line_offsets[:-1]], _BLANK),
        np.where(n_bytes > 0, byte_classes[line_offsets[1:] - 1], _BLANK),
        _flag_duplicates(hash_strings(lines), text_ids),
        *(
            _quantise_ratio(class_counts[:, kind], n_bytes)
            for kind in (_UPPER, _DIGIT, _STOP, _PAUSE, _SYMBOL)
        ),
        *(_quantise_ratio(segment_sums(mask, n_words), n_words) for mask in word_masks),
    ]
    return (
        np.minimum(np.column_stack(levels), _NUM_LEVELS - 1).astype(np.uint8),
        pc.utf8_length(lines).to_numpy(),
        line_counts,
    )


def _build_feature_indices(levels: np.ndarray, line_counts: np.ndarray) -> np.ndarray:
    """Return feature indices (one column per line) for the levels of each line and its two neighbours."""
    is_first_line = (segment_positions(line_counts) == 0)[:, None]
    prev_levels = np.where(is_first_line, _NUM_LEVELS, np.roll(levels, 1, axis=0))
    next_levels = np.roll(np.where(is_first_line, _NUM_LEVELS, levels), -1, axis=0)
    indices = np.hstack([prev_levels, levels, next_levels]) + np.arange(
        0, _NUM_FEATURES, _NUM_LEVELS + 1, dtype=np.int16
    )
    return np.ascontiguousarray(indices.T)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_lines: int
) -> pa.Table:
    """Sample whole documents in hash order until either limit is reached, returning their `label` and line `levels`."""
    consistent_labels = (
        labels.groupBy("key")
        .agg(F.avg("label").alias("label"))
        .filter(F.col("label").isin(0, 1))
    )
    matched_labels = lookup_join(
        consistent_labels, docs.select("key").distinct(), ["key"], "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("key"), "key").limit(
        max_documents
    )

    def compute_levels(texts: pa.Array) -> tuple:
        levels, _, line_counts = compute_line_metrics(texts)
        return line_counts, [
            doc_levels.tobytes()
            for doc_levels in np.split(levels, np.cumsum(line_counts)[:-1])
        ]

    labelled = docs.join(F.broadcast(sampled_labels), "key")
    metrics = annotate(
        labelled, F.col("text"), {"lines": "bigint", "levels": "binary"}, compute_levels
    ).drop("text")
    with staged(
        metrics.filter(F.col("lines") <= max_lines).withColumn(
            "lot", F.xxhash64("key", "levels")
        )
    ) as eligible:
        doc_sizes = (
            eligible.select("lot", "lines")
            .distinct()
            .orderBy("lot")
            .limit(max_documents)
        )
        running_totals = doc_sizes.select(
            "lot", F.sum("lines").over(Window.orderBy("lot")).alias("upto")
        )
        sample = eligible.join(
            F.broadcast(running_totals.filter(F.col("upto") <= max_lines)), "lot"
        )
        return sample.distinct().toArrow().sort_by("lot")


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_documents: int = 8_000,
    max_lines: int = 100_000,
    penalty: float = 3.0,
    steps: int = 60,
) -> ChainModel:
    """Fit the CRF on a sample of at most `max_documents` whole labelled documents and `max_lines` total lines.

    Each line inherits its document's label, 1 for good and 0 for bad. Several documents are concatenated into each
    training sequence, because the CRF would otherwise never see the label change between consecutive lines.

    Null keys, labels other than 0 and 1, and keys with conflicting labels are excluded. Duplicate rows count once.
    If there are no usable labels, the model gives every line a probability of 0.5.
    """
    doc_labels = labels.select(
        F.col(key).alias("key"), F.col(label).try_cast("int").alias("label")
    )
    texts = docs.select(F.col(key).alias("key"), sanitise_text(text).alias("text"))
    sample = _sample_training_data(
        texts, doc_labels.filter(F.col("label").isin(0, 1)), max_documents, max_lines
    )
    if not sample.num_rows:
        return ChainModel(np.zeros(_NUM_FEATURES), np.zeros((2, 2)))
    line_counts = sample["lines"].to_numpy()
    levels = np.frombuffer(b"".join(sample["levels"].to_pylist()), np.uint8).reshape(
        -1, _NUM_LINE_METRICS
    )
    line_labels = np.repeat(sample["label"].to_numpy().astype(np.int64), line_counts)
    chain_lengths = np.add.reduceat(
        line_counts, np.arange(0, len(line_counts), _DOCUMENTS_PER_CHAIN)
    )
    return ChainModel.fit(
        _build_feature_indices(levels, line_counts),
        line_labels,
        chain_lengths,
        _NUM_FEATURES,
        penalty,
        steps,
    )


def score_quality(
    docs: DataFrame, model: ChainModel, *, text: str = "text"
) -> DataFrame:
    """Add `line_scores`, the probability that each line is good, and `score`, their mean weighted by line length.

    Null, empty and whitespace-only texts score 0. Rows are scored independently, so duplicate rows and null ids
    pass through. Existing `line_scores` and `score` columns are overwritten; all other columns are preserved.
    """

    def score_batch(texts: pa.Array) -> tuple:
        levels, lengths, line_counts = compute_line_metrics(texts)
        line_scores, _ = model.marginals(
            _build_feature_indices(levels, line_counts), line_counts
        )
        means = segment_sums(line_scores * lengths, line_counts) / np.maximum(
            segment_sums(lengths, line_counts), 1
        )
        return to_list_array(line_scores, line_counts), np.minimum(means, 1.0)

    return annotate(
        docs,
        sanitise_text(text),
        {"line_scores": "array<double>", "score": "double"},
        score_batch,
    )
