"""Tests for the line-level CRF against brute-force enumeration, and for the classifier on held-out texts."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from pulselake.llm.crf import ChainModel
from pulselake.llm.quality import (
    compute_line_metrics,
    score_quality,
    train_quality_model,
)
from tests.expected import assert_rows, collect_rows
from tests.feeds import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_numbered_documents_df,
    prose,
    with_conflicting_columns,
)

LABELS = {"doc_id": "bigint", "quality": "int"}


def junk(rng: random.Random, lines: int) -> str:
    """Generate low-quality test text by deliberately corrupting prose."""
    text = prose(rng, lines)
    corrupted_texts = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        (text.split()[0] + " ") * 40,
    ]
    return rng.choice(corrupted_texts)


def generate_examples(seed: int, count: int) -> tuple[list[str], list[int]]:
    rng = random.Random(seed)
    labels = [int(n % 3 > 0) for n in range(count)]
    return [
        (prose if label else junk)(rng, rng.randint(1, 6)) for label in labels
    ], labels


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = generate_examples(1, 300)
    invalid_labels = [(None, 1), (0, None), (1, 7), (2, 0), (9_999, 1)]
    return train_quality_model(
        make_numbered_documents_df(spark, texts),
        make_df(spark, LABELS, [*enumerate(labels), *invalid_labels]),
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    crf = ChainModel(rng.normal(0, 2, 9), rng.normal(0, 2, (2, 2)))
    lengths = np.array([1, 7, 2, 5])
    features = rng.integers(0, 9, (3, lengths.sum()))
    reference_marginals = []
    reference_transitions = np.zeros((2, 2))
    for emissions in np.split(
        crf.weights[features].sum(axis=0), np.cumsum(lengths)[:-1]
    ):
        label_seqs = np.array(list(itertools.product((0, 1), repeat=len(emissions))))
        weights = np.exp(
            label_seqs @ emissions
            + crf.transitions[label_seqs[:, :-1], label_seqs[:, 1:]].sum(axis=1)
        )
        reference_marginals += list(weights @ label_seqs / weights.sum())
        np.add.at(
            reference_transitions,
            (label_seqs[:, :-1], label_seqs[:, 1:]),
            weights[:, None] / weights.sum(),
        )
    marginals, transition_counts = crf.marginals(features, lengths)
    assert marginals == pytest.approx(reference_marginals)
    assert transition_counts == pytest.approx(reference_transitions)


def test_classifies_held_out_texts(spark, model):
    texts, labels = generate_examples(2, 150)
    scored_rows = collect_rows(
        score_quality(make_numbered_documents_df(spark, texts), model).select(
            "doc_id", "score"
        )
    )
    assert sum((score >= 0.5) == labels[doc_id] for doc_id, score in scored_rows) >= 147


def test_mixed_text_is_scored_per_line_and_weighted_by_length(spark, model):
    rng = random.Random(3)
    lines = [
        *prose(rng, 20_000).split("\n"),
        *prose(rng, 10_000).upper().replace(" ", "!! ").split("\n"),
    ]
    scored_row = score_quality(
        make_numbered_documents_df(spark, ["\n".join(lines)]), model
    ).first()
    assert (
        np.mean(scored_row.line_scores[:20_000])
        > 0.9
        > 0.1
        > np.mean(scored_row.line_scores[20_000:])
    )
    assert scored_row.score == pytest.approx(
        np.average(scored_row.line_scores, weights=list(map(len, lines)))
    )


def test_line_metrics_are_independent_of_batching():
    texts = pa.array(
        [text or "" for text in EDGE_CASE_TEXTS] + ["a a\na a", "a a\na a"]
    )
    unbatched_metrics = [
        compute_line_metrics(texts[i : i + 1])[0] for i in range(len(texts))
    ]
    assert (compute_line_metrics(texts)[0] == np.vstack(unbatched_metrics)).all()


def test_only_blank_texts_score_zero(spark, model):
    for text, score in collect_rows(
        score_quality(make_numbered_documents_df(spark, EDGE_CASE_TEXTS), model).select(
            "text", "score"
        )
    ):
        assert 0 < score <= 1 if (text or "").strip() else score == 0


def test_training_sample_respects_document_and_line_limits(spark, monkeypatch):
    monkeypatch.setattr(ChainModel, "fit", lambda features, labels, *_: len(labels))
    docs_df = make_numbered_documents_df(spark, ["a\nb\nc"] * 50)
    labels_df = make_df(spark, LABELS, [(n, 1) for n in range(50)] * 2)
    assert (
        train_quality_model(docs_df.union(docs_df), labels_df, max_documents=10) == 30
    )
    assert train_quality_model(docs_df, labels_df, max_lines=20) == 18


def test_handles_duplicates_null_ids_conflicting_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, "Text.")] * 2),
        "score",
        "label",
        "lines",
        "quality",
    )
    untrained_model = train_quality_model(docs_df, make_df(spark, LABELS, []))
    assert_rows(
        score_quality(docs_df, untrained_model).select("doc_id", "label", "score"),
        [(None, "clash", 0.5)] * 2,
    )
    assert score_quality(
        make_numbered_documents_df(spark, []), untrained_model
    ).isEmpty()
