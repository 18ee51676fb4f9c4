"""Tests for the log-bilinear model: token counts, probability normalisation, gradients and held-out scores."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from pulselake.llm.lm_scoring import score_texts, train_scoring_model
from pulselake.llm.log_bilinear import Hyperparameters, Network
from tests.expected import assert_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_numbered_documents_df,
    with_conflicting_columns,
    generate_words,
)

SMALL_HYPERPARAMETERS = Hyperparameters(
    classes=4, slots=8, dimensions=8, batch_tokens=256
)
VOCABULARY = sorted(set(generate_words(random.Random(0), 60)))


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def generate_cyclic_text(rng: random.Random, length: int) -> str:
    """Generate text that cycles through a fixed word sequence, with occasional random substitutions."""
    start = rng.randrange(12)
    return " ".join(
        VOCABULARY[n % 12] if rng.random() < 0.9 else rng.choice(VOCABULARY)
        for n in range(start, length)
    )


TRAINING_TEXTS = [
    *(generate_cyclic_text(random.Random(seed), 200) for seed in range(150)),
    *EDGE_CASE_TEXTS,
    "w" * 500,
    "w" * 500,
]


@pytest.fixture(scope="module")
def model(spark):
    return train_scoring_model(
        make_numbered_documents_df(spark, TRAINING_TEXTS),
        shape=SMALL_HYPERPARAMETERS,
        broadcast_tokens=20,
    )


@pytest.fixture
def network():
    rng = np.random.default_rng(1)
    untrained = Network(
        SMALL_HYPERPARAMETERS, rng.dirichlet(np.ones(SMALL_HYPERPARAMETERS.symbols))
    )
    return Network(
        SMALL_HYPERPARAMETERS,
        untrained.priors,
        rng.normal(0, 0.5, untrained.table.shape),
    )


def test_counts_and_base_scores_are_exact_for_broadcast_and_joined_tokens(spark, model):
    texts = [
        *TRAINING_TEXTS[-15:],
        "unseen " * 9,
        generate_cyclic_text(random.Random(-1), 600_000),
    ]
    counts = Counter(token for text in TRAINING_TEXTS for token in tokens(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            len(doc_tokens),
            sum(t in counts for t in doc_tokens),
            math.fsum(
                math.log10((counts[t] + 0.1) / smoothed_total) for t in doc_tokens
            ),
        )
        for doc_id, doc_tokens in enumerate(map(tokens, texts))
    ]
    assert (model.total, model.distinct) == (counts.total(), len(counts))
    assert 0 < len(model.lexicon.tokens) <= 20 < len(counts)
    assert_rows(
        score_texts(make_numbered_documents_df(spark, texts), model).drop("score"),
        expected,
    )


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(spark, model):
    rng = random.Random(-2)
    text = generate_cyclic_text(rng, 300)
    shuffled_text = " ".join(rng.sample(text.split(), len(text.split())))
    original_row, shuffled_row = (
        score_texts(make_numbered_documents_df(spark, [text, shuffled_text]), model)
        .orderBy("doc_id")
        .collect()
    )
    assert original_row.base_score == pytest.approx(shuffled_row.base_score)
    assert 0 > original_row.score > 0.75 * original_row.base_score > shuffled_row.score


def test_symbol_probabilities_sum_to_one_given_context(network):
    sequences = np.array(
        [[3, 17, symbol] for symbol in range(SMALL_HYPERPARAMETERS.symbols)]
    )
    log_probs = network.log_probabilities(sequences.ravel(), np.full(len(sequences), 3))
    assert np.exp(log_probs[2::3]).sum() == pytest.approx(1, abs=1e-5)


def test_symbol_masses_sum_to_smoothed_token_count(model):
    assert model.lexicon.masses.sum() == pytest.approx(
        model.total + 0.1 * (model.distinct + SMALL_HYPERPARAMETERS.classes)
    )


def test_context_does_not_cross_document_boundaries(network):
    batch_log_probs = network.log_probabilities(
        np.array([5, 6, 7, 8]), np.array([2, 2])
    )
    assert batch_log_probs[2:] == pytest.approx(
        network.log_probabilities(np.array([7, 8]), np.array([2])), abs=1e-5
    )


def test_gradient_matches_finite_difference_of_noise_contrastive_objective(network):
    symbols = np.array([1, 9, 9, 30])
    noise = np.array([[2, 9], [17, 17]])
    contexts = network.contexts(symbols, np.array([4]))

    def compute_objective(weights: np.ndarray) -> float:
        total = 0.0
        for position, symbol in enumerate(symbols):
            predicted = (
                weights[contexts[:, position]]
                * weights[-SMALL_HYPERPARAMETERS.context :]
            ).sum(axis=0)
            predicted[0] = 1
            for candidate, sign in (symbol, 1), *(
                (noise_symbol, -1) for noise_symbol in noise[position // 2]
            ):
                for row in (
                    candidate,
                    SMALL_HYPERPARAMETERS.symbols
                    + candidate // SMALL_HYPERPARAMETERS.slots,
                ):
                    total -= np.logaddexp(
                        0, -sign * (weights[row] @ predicted - math.log(2))
                    )
        return total

    weights = network.table.astype(float)
    step = np.random.default_rng(2).normal(0, 1e-5, network.table.shape)
    central_difference = (
        compute_objective(weights + step) - compute_objective(weights - step)
    ) / 2
    assert (network.gradient(contexts, symbols, noise) * step).sum() == pytest.approx(
        central_difference, rel=1e-3
    )


def test_scores_every_row_with_duplicates_null_ids_and_conflicting_columns(
    spark, model
):
    rare_text = f"{VOCABULARY[-1]} {VOCABULARY[-2]}"
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(1, rare_text), (1, rare_text), (None, rare_text)]),
        "score",
        "token",
        "count",
        "rare",
    )
    scored_rows = collect_rows(score_texts(docs_df, model))
    assert Counter(row[:3] for row in scored_rows) == {(1, 3, 3): 2, (None, 3, 3): 1}
    assert [row[-1] for row in scored_rows] == pytest.approx([scored_rows[0][-1]] * 3)


def test_all_tokens_are_out_of_vocabulary_with_empty_training_data(spark):
    empty_model = train_scoring_model(
        make_numbered_documents_df(spark, []), shape=SMALL_HYPERPARAMETERS
    )
    scored_df = score_texts(
        make_numbered_documents_df(spark, ["two words"]), empty_model
    )
    assert_rows(
        scored_df,
        [(0, 3, 0, 0.0, -3 * math.log10(SMALL_HYPERPARAMETERS.classes))],
        tolerance=1e-5,
    )
    assert score_texts(make_numbered_documents_df(spark, []), empty_model).isEmpty()
