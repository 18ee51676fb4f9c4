"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from pulselake.llm import near_dedup
from pulselake.llm.minhash import TensoredBands, hash_shingles
from pulselake.llm.near_dedup import find_near_duplicates
from tests.expected import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_numbered_documents_df,
    with_conflicting_columns,
    generate_words,
)


def brute_force(texts: list) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {b" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized
    ]
    roots = list(range(len(texts)))
    for left, right in itertools.combinations(range(len(texts)), 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 4 * overlap >= 3 * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            pair_roots = roots[left], roots[right]
            roots = (
                [min(pair_roots) if root in pair_roots else root for root in roots]
                if len(set(pair_roots)) > 1
                else roots
            )
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in enumerate(roots)
    ]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    positions = rng.sample(range(len(words)), num_edits)
    return [
        f"new{rng.random()}" if i in positions else word for i, word in enumerate(words)
    ]


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of candidate pairs passed to each verification call."""
    pair_counts = []
    original_confirmed = near_dedup._confirmed

    def spy_confirmed(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", spy_confirmed)
    return pair_counts


def test_matches_brute_force_on_chains_thresholds_and_edge_cases(spark):
    rng = random.Random(1)
    chain_words = generate_words(rng, 400)
    long_doc = generate_words(rng, 200_000)
    boundary_doc = [f"w{n}" for n in range(104)]
    texts = [chain_words[start : start + 100] for start in range(0, 300, 10)]
    texts += [
        boundary_doc,
        boundary_doc[:79],
        [*boundary_doc[26:]],
        long_doc,
        replace_random_words(rng, long_doc, 500),
        long_doc[:100_000],
    ]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    texts += ["a b c d", "a b c d e", "a a a a a", "A a a a a a", "É", "é"]
    rng.shuffle(texts)
    assert_rows(
        find_near_duplicates(make_numbered_documents_df(spark, texts)),
        brute_force(texts),
    )


@pytest.mark.parametrize("crowd", [2, 8])
def test_finds_near_threshold_matches_in_large_buckets(spark, crowd):
    rng = random.Random(2)
    base = generate_words(rng, 90)
    passage = generate_words(rng, 60)
    texts = [
        replace_random_words(rng, base, rng.choice([2, 3, 4, 4, 5])) for _ in range(120)
    ]
    texts += [passage + generate_words(rng, rng.randint(9, 30)) for _ in range(120)]
    texts += [replace_random_words(rng, text, 1) for text in rng.sample(texts, 40)]
    texts = list(map(" ".join, rng.sample(texts, len(texts))))
    assert_rows(
        find_near_duplicates(make_numbered_documents_df(spark, texts), crowd=crowd),
        brute_force(texts),
    )


def test_skewed_buckets_avoid_all_pairs_comparison(spark, compared):
    rng = random.Random(3)
    base = generate_words(rng, 200)
    passage = generate_words(rng, 80)
    groups = [[base] * 1000, [replace_random_words(rng, base, 1) for _ in range(1000)]]
    groups.append([passage + generate_words(rng, 20) for _ in range(1000)])
    result_df = find_near_duplicates(
        make_numbered_documents_df(
            spark, [" ".join(text) for group in groups for text in group]
        )
    )
    assert_rows(
        result_df.select("doc_id", "component_id"),
        [(n, 0 if n < 2000 else n) for n in range(3000)],
    )
    assert sum(compared) < 20 * 3000


def test_half_key_collision_rate_matches_miss_probability_model():
    bands, num_pairs = TensoredBands(), 1500
    texts = [
        " ".join(f"{pair}-{n}" for n in range(length))
        for pair in range(num_pairs)
        for length in (84, 64)
    ]
    keys = bands.half_keys(*hash_shingles(pa.array(texts), 5))
    collision_counts = (keys[0::2] == keys[1::2]).sum(axis=1)
    assert np.mean(collision_counts) == pytest.approx(24 * 0.75**3, rel=0.03)
    assert np.var(collision_counts) == pytest.approx(
        24 * 0.75**3 * (1 - 0.75**3), rel=0.15
    )
    assert (
        bands.tables == 276
        and bands.miss_probability(0.75) < 4e-5
        and bands.miss_probability(0.85) < 5e-9
    )


def test_handles_duplicates_null_ids_conflicting_columns_and_empty_input(spark):
    rows = [(2, "same"), (2, "same"), (3, "same"), (None, "same"), (None, None)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "node", "size", "root", "kept", "digest"
    )
    expected = [
        (2, 1, 2, True),
        (2, 1, 2, True),
        (3, 1, 2, False),
        (None, 1, None, True),
        (None, 0, None, True),
    ]
    assert_rows(find_near_duplicates(docs_df), expected)
    assert find_near_duplicates(make_numbered_documents_df(spark, [])).isEmpty()


def test_rows_with_same_id_are_treated_as_one_document(spark):
    text_a, text_b = (" ".join(f"{letter}{n}" for n in range(40)) for letter in "ab")
    rows = [(5, text_a), (5, text_b), (1, text_a + " more"), (7, text_b + " more")]
    expected = [
        (5, 36, 1, False),
        (5, 36, 1, False),
        (1, 37, 1, True),
        (7, 37, 1, False),
    ]
    assert_rows(find_near_duplicates(make_documents_df(spark, rows)), expected)
