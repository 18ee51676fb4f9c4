"""Detect benchmark contamination in a corpus by n-gram overlap, so that models are not trained on evaluation data."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.llm.arrays import to_list_array, segment_ids, segment_positions
from pulselake.llm.batches import annotate, sanitise_text
from pulselake.llm.wu_manber import WuManberMatcher, WordBuffer
from pulselake.operators.frames import union_by_name, get_unused_column_name
from pulselake.operators.joins import lookup_join
from pulselake.operators.scans import RunningAggregate, add_running_aggregates
from pulselake.storage.scratch import materialize

WINDOW_WORDS = 13

_HIT_COLUMNS = {"hit_words": "array<int>", "item_ids": "array<string>"}


class _ItemIndex:
    """Wu-Manber index for a block of items. Uses one matcher per n-gram length so short items don't limit all shifts."""

    def __init__(self, items: pa.Table, window: int) -> None:
        self._ids = items["item_id"].to_numpy()
        words = WordBuffer.of(items["text"].combine_chunks())
        lengths = np.minimum(words.counts, window)
        self._matchers = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            ngram_counts = np.where(lengths == length, words.counts - length + 1, 0)
            self._matchers.append(
                WuManberMatcher(
                    words,
                    words.offsets[segment_ids(ngram_counts)]
                    + segment_positions(ngram_counts),
                    length,
                )
            )

    def search(self, texts: pa.Array) -> tuple:
        """Return the word count, matched word positions and matching item ids for each text."""
        words = WordBuffer.of(texts)
        is_hit = np.zeros(len(words), bool)
        item_ids_by_text: list[set] = [set() for _ in range(len(texts))]
        for matcher in self._matchers:
            for match_starts, item_indices in matcher.occurrences(words):
                is_hit[match_starts[:, None] + np.arange(matcher.length)] = True
                for text_index in set(words.text_of(match_starts).tolist()):
                    item_ids_by_text[text_index].update(self._ids[item_indices])
        hits = np.flatnonzero(is_hit)
        text_indices = words.text_of(hits)
        positions = to_list_array(
            hits - words.offsets[text_indices],
            np.bincount(text_indices, minlength=len(texts)),
        )
        return (
            words.counts,
            positions,
            [sorted(item_ids - {None}) for item_ids in item_ids_by_text],
        )


def _iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the items in blocks that exceed `block_bytes` by at most one item. Always yields at least one block."""
    item_bytes = F.octet_length("text") + F.zeroifnull(F.octet_length("item_id")) + 1
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= block_bytes:
        yield items.toArrow()
        return
    bucket = F.pmod(
        F.xxhash64("item_id", "text"), F.lit(total_bytes // block_bytes + 1)
    )
    with_offsets = materialize(
        add_running_aggregates(
            items.distinct(),
            [],
            ["item_id", "text"],
            bucket,
            end=RunningAggregate(F.sum, item_bytes),
        )
    )
    block_col = F.floor(F.col("end") / block_bytes)
    for (block_id,) in with_offsets.select(block_col).distinct().collect():
        yield with_offsets.filter(block_col == block_id).toArrow()


def _search_block(
    docs: DataFrame, text: Column, items: pa.Table, window: int
) -> DataFrame:
    index_bc = docs.sparkSession.sparkContext.broadcast(_ItemIndex(items, window))
    return annotate(
        docs,
        text,
        {"n_words": "bigint"} | _HIT_COLUMNS,
        lambda texts: index_bc.value.search(texts),
    )


def _merge_block_hits(
    results: DataFrame, text: Column, extra_hits: DataFrame
) -> DataFrame:
    """Merge the hits from other blocks into `results`, joining on the text's SHA-256 `digest`."""
    digest_col = get_unused_column_name(results, "_digest")
    extra_col = get_unused_column_name(results, "_more")
    hits_agg = F.struct(
        *(F.flatten(F.collect_list(name)).alias(name) for name in _HIT_COLUMNS)
    )
    hits_by_digest = extra_hits.groupBy(F.col("digest").alias(digest_col)).agg(
        hits_agg.alias(extra_col)
    )
    joined = lookup_join(
        results.withColumn(digest_col, F.sha2(text, 256)),
        hits_by_digest,
        [digest_col],
        "left",
    )
    merged_columns = {
        name: F.sort_array(
            F.array_union(name, F.coalesce(F.col(extra_col)[name], F.col(name)))
        )
        for name in _HIT_COLUMNS
    }
    return joined.withColumns(merged_columns).drop(digest_col, extra_col)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    min_percent: int = 5,
    block_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Search the full text of each document for every `window`-word n-gram of every benchmark item.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. An item shorter than `window`
    words must match in full. Adds or replaces these columns:

    - `n_words`, `n_hit` and `hit_words`: the word count, and the count and zero-based positions of matched words.
    - `item_ids`: the distinct ids of the matching items, as sorted strings.
    - `contaminated`: true if there is a match and at least `min_percent` percent of the words are matched.

    Items are broadcast in blocks of `block_bytes` of text, and the corpus is scanned once per block. No shuffle
    is needed when there is only one block.

    A null or empty text has no words and is not contaminated; a null or empty item matches nothing. An item with
    a null id still matches but is omitted from `item_ids`. Duplicate items count once. Duplicate documents and
    null ids pass through.
    """
    items = benchmark.select(
        F.col(item_id).cast("string").alias("item_id"),
        sanitise_text(item_text).alias("text"),
    )
    blocks = _iter_item_blocks(items, block_bytes)
    doc_text = sanitise_text(text)
    results = _search_block(docs, doc_text, next(blocks), window)
    extra_hits = []
    for block in blocks:
        hits = _search_block(docs.select(text), doc_text, block, window).filter(
            F.size("hit_words") > 0
        )
        extra_hits.append(
            materialize(
                hits.select(
                    F.sha2(doc_text, 256).alias("digest"), *_HIT_COLUMNS
                ).distinct()
            )
        )
    if extra_hits:
        results = _merge_block_hits(results, doc_text, union_by_name(*extra_hits))
    n_hit = F.size("hit_words").cast("bigint")
    return results.withColumns(
        {
            "n_hit": n_hit,
            "contaminated": (n_hit > 0)
            & (100 * n_hit >= min_percent * F.col("n_words")),
        }
    )
