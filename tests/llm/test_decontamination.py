"""Tests for benchmark decontamination, using a brute-force n-gram search as a reference."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from pulselake.llm.decontamination import find_contamination
from pulselake.llm.wu_manber import WuManberMatcher, WordBuffer
from tests.expected import assert_rows
from tests.feeds import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_numbered_documents_df,
    with_conflicting_columns,
    generate_words,
)

ITEMS = {"item_id": "bigint", "text": "string"}
RESULT_COLUMNS = ["doc_id", "n_words", "hit_words", "n_hit", "item_ids", "contaminated"]


def split(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force(texts: list, items: list) -> list[tuple]:
    item_ids_by_ngram: dict[tuple, set] = {}
    for item_id, text in items:
        words = split(text)
        for start in range(max(len(words) - 12, bool(words))):
            item_ids_by_ngram.setdefault(words[start : start + 13], set()).add(item_id)
    rows = []
    for doc_id, words in enumerate(map(split, texts)):
        hit_positions, matched_ids = set(), set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        sorted_ids = sorted(map(str, matched_ids - {None}))
        rows.append(
            (
                doc_id,
                len(words),
                sorted(hit_positions),
                len(hit_positions),
                sorted_ids,
                bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            )
        )
    return rows


@pytest.mark.parametrize("block_bytes", [2**20, 600])
def test_finds_all_matches_with_single_or_multiple_blocks(spark, block_bytes):
    rng = random.Random(1)
    # Use a small vocabulary to make near misses frequent. Two words differ only after the hashed 8-byte prefix.
    vocabulary = ["a", "B", "é", "longwordone", "longwordtwo"]
    items = [
        (item_id, " ".join(rng.choices(vocabulary, k=size)))
        for item_id, size in enumerate([3, 4, 5, 7, 12, 13, 14, 30] * 2)
    ]
    items += [
        items[0],
        (None, "solo"),
        (100, "Two-words"),
        (101, None),
        (102, "?!"),
        (103, items[7][1]),
    ]
    texts = [*EDGE_CASE_TEXTS, "two", "words", "SOLO!"]
    for _ in range(150):
        excerpt = rng.choice(items[:16])[1].split()[rng.randrange(3) :]
        doc_words = [
            *rng.choices(vocabulary, k=rng.randrange(300)),
            *excerpt,
            *rng.choices(vocabulary, k=rng.randrange(3)),
        ]
        texts.append(
            "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in doc_words)
        )
    result_df = find_contamination(
        make_numbered_documents_df(spark, texts),
        make_df(spark, ITEMS, items),
        block_bytes=block_bytes,
    )
    assert_rows(result_df.select(RESULT_COLUMNS), brute_force(texts, items))


def test_applies_five_percent_threshold_and_finds_match_at_end_of_long_text(spark):
    passage = " ".join(f"q{n}" for n in range(13))
    texts = [
        "x " * num_filler_words + passage for num_filler_words in (247, 248, 1_000_000)
    ]
    result_df = find_contamination(
        make_numbered_documents_df(spark, texts), make_df(spark, ITEMS, [(7, passage)])
    )
    expected = [(260, 13, True), (261, 13, False), (1_000_013, 13, False)]
    assert_rows(result_df.select("n_words", "n_hit", "contaminated"), expected)


def test_wu_manber_shifts_skip_most_words(monkeypatch):
    rng = random.Random(2)
    pattern_buffer, text_buffer = (
        WordBuffer.of(pa.array([" ".join(generate_words(rng, count))]))
        for count in (500, 50_000)
    )
    matcher = WuManberMatcher(pattern_buffer, np.arange(488), 13)
    hash_counts = []
    original_block_hashes = text_buffer.block_hashes
    monkeypatch.setattr(
        text_buffer,
        "block_hashes",
        lambda starts, n: hash_counts.append(len(starts))
        or original_block_hashes(starts, n),
    )
    matcher.unskipped(text_buffer)
    assert sum(hash_counts) < len(text_buffer) / 9


def test_handles_duplicates_null_ids_conflicting_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, "the answer")] * 2),
        "n_hit",
        "contaminated",
        "item_ids",
        "digest",
    )
    items_df = with_conflicting_columns(make_df(spark, ITEMS, [(1, "Answer")]), "end")
    assert_rows(
        find_contamination(docs_df, items_df).select(RESULT_COLUMNS),
        [(None, 2, [1], 1, ["1"], True)] * 2,
    )
    assert_rows(
        find_contamination(docs_df, items_df.limit(0)).select(RESULT_COLUMNS),
        [(None, 2, [], 0, [], False)] * 2,
    )
    assert find_contamination(make_numbered_documents_df(spark, []), items_df).isEmpty()
