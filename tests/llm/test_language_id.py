"""Tests for language identification, using held-out labels and reference n-gram counts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from pulselake.llm import language_id
from pulselake.llm.language_id import Ngrams, identify_language, train_language_model
from tests.expected import assert_rows, collect_rows
from tests.feeds import make_df
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    make_numbered_documents_df,
    prose,
    with_conflicting_columns,
)

LABELLED = DOCUMENTS | {"lang": "string"}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    valid_rows = [
        (0, prose(rng, 3, language), language)
        for language in SYLLABLES
        for _ in range(20)
    ]
    invalid_rows = [(1, None, "xx"), (2, "123", "xx"), (None, prose(rng, 2), None)]
    return train_language_model(
        make_df(spark, LABELLED, valid_rows + invalid_rows).repartition(3)
    )


def test_predicts_language_of_held_out_texts(spark, model):
    rng = random.Random(2)
    labels = [*SYLLABLES] * 30
    predictions_df = identify_language(
        make_numbered_documents_df(
            spark, [prose(rng, 1, language) for language in labels]
        ),
        model,
    )
    assert model.languages == ["de", "en", "fi"]
    assert_rows(
        predictions_df.filter("score BETWEEN 0.5 AND 1").select("doc_id", "lang_pred"),
        enumerate(labels),
    )


def test_bucket_probabilities_sum_to_one_per_language(model):
    assert np.exp(model.log_probabilities[:, :-1].astype(float)).sum(
        axis=1
    ) == pytest.approx(1, abs=1e-4)


def test_distinct_ngrams_map_one_to_one_to_buckets():
    [(_, _, buckets)] = Ngrams(longest=3, bits=24).blocks(pa.array(["Abab, 7 ab"]))
    normalised_text = "__ abab ab "
    ngrams = [
        normalised_text[end - size : end]
        for size in (1, 2, 3)
        for end in range(3, len(normalised_text) + 1)
    ]
    assert (
        len(set(ngrams))
        == len(set(buckets.ravel()))
        == len(set(zip(ngrams, buckets.ravel(), strict=True)))
    )


def test_posteriors_are_independent_of_batching_and_block_size(model, monkeypatch):
    texts = pa.array(["an ei", "", "ü", "aa th ch " * 3, "kk"])
    unbatched_posteriors = np.vstack(
        [model.posteriors(texts[i : i + 1]) for i in range(len(texts))]
    )
    monkeypatch.setattr(language_id, "_CHARACTERS_PER_BLOCK", 7)
    assert model.posteriors(texts) == pytest.approx(unbatched_posteriors, abs=1e-5)


def test_long_text_is_scored_without_truncation(spark, model):
    rng = random.Random(3)
    text = prose(rng, 2_000, "en") + prose(rng, 20_000, "fi")
    assert (
        identify_language(make_numbered_documents_df(spark, [text]), model)
        .first()
        .lang_pred
        == "fi"
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    undetermined_df = identify_language(
        make_numbered_documents_df(spark, EDGE_CASE_TEXTS), model
    ).filter("lang_pred = 'und' AND score = 0")
    assert_rows(
        undetermined_df.select("text"),
        [[text] for text in EDGE_CASE_TEXTS if not any(map(str.isalpha, text or ""))],
    )


def test_preserves_duplicates_null_ids_and_extra_columns(spark, model):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, "Schei ungkeit")] * 2), "score", "LANG_PRED"
    )
    predictions_df = identify_language(docs_df, model)
    assert predictions_df.columns == [
        "doc_id",
        "text",
        "_result",
        "row",
        "key",
        "a.b",
        "lang_pred",
        "score",
    ]
    assert [row[:-1] for row in collect_rows(predictions_df)] == [
        (None, "Schei ungkeit", *["clash"] * 4, "de")
    ] * 2


def test_ties_are_broken_alphabetically(spark):
    docs_df = make_df(spark, LABELLED, [(1, "same", "zz"), (2, "same", "aa")])
    assert_rows(
        identify_language(docs_df, train_language_model(docs_df)).select(
            "lang_pred", "score"
        ),
        [("aa", 0.5)] * 2,
    )


def test_handles_empty_training_data_and_empty_input(spark, model):
    empty_model = train_language_model(make_df(spark, LABELLED, []))
    assert_rows(
        identify_language(make_numbered_documents_df(spark, ["words"]), empty_model),
        [(0, "words", "und", 0.0)],
    )
    assert identify_language(make_numbered_documents_df(spark, []), model).isEmpty()


def test_rejects_model_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_MODEL_CELLS", 2 * 2**4)
    with pytest.raises(ValueError, match="over 2 values"):
        train_language_model(
            make_df(spark, LABELLED, [(1, "text", language) for language in "abc"]),
            ngrams=Ngrams(bits=4),
        )
