"""Tests that each corpus pipeline stage filters out exactly the expected rows."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pulselake.storage.scratch import materialize
from tests.expected import assert_rows, collect_rows
from tests.feeds import make_arrow_table, make_df
from tests.llm.corpus import DOCUMENTS, prose, with_conflicting_columns

LABELLED = DOCUMENTS | {"lang": "string"}
QUESTION, SHORT, LONG = (
    prose(random.Random(num_lines), num_lines) for num_lines in (3, 12, 12_000)
)
CLEAN_ROWS = [
    (1, SHORT, "en"),
    (2, f"{LONG}\n{QUESTION}", None),
    (3, prose(random.Random(4), 4, "de"), "de"),
    (None, prose(random.Random(5), 5), "en"),
]
REJECTED_ROWS_BY_STAGE = {
    "language_id": [(10, None, "en"), (11, "", None), (12, "12 + 34", "de")],
    "exact_dedup": [(20, SHORT.replace("\n", " \t"), "en"), CLEAN_ROWS[2]],
    "near_dedup": [(30, SHORT + " One more.", "en"), (31, SHORT.upper(), "en")],
    "decontamination": [(40, f"{prose(random.Random(6), 6)}\n{QUESTION}", "en")],
}
ALL_ROWS = CLEAN_ROWS + [
    row for rows in REJECTED_ROWS_BY_STAGE.values() for row in rows
]


@pytest.fixture
def folder(tmp_path):
    benchmark_table = make_arrow_table(
        {"item_id": "bigint", "text": "string"}, [(1, QUESTION)]
    )
    pq.write_table(benchmark_table, tmp_path / "benchmark.parquet")
    return tmp_path


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, folder):
    docs_df = with_conflicting_columns(
        make_df(spark, LABELLED, ALL_ROWS),
        "score",
        "kept",
        "contaminated",
        "token_ids",
        "_maybe",
    )
    expected_rows = list(ALL_ROWS)
    expected_dtypes = docs_df.dtypes
    *filter_stages, (_, tokenise) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, str(folder)))
        for row in REJECTED_ROWS_BY_STAGE[name]:
            expected_rows.remove(row)
        assert docs_df.dtypes == expected_dtypes
        assert_rows(docs_df.select(*LABELLED), expected_rows)
    tokenised_df = tokenise(spark, docs_df, str(folder)).filter(
        "round_trips AND n_tokens = size(token_ids) AND n_tokens > 0"
    )
    assert_rows(tokenised_df.select("doc_id"), [row[:1] for row in CLEAN_ROWS])


@pytest.mark.parametrize("rows", [ALL_ROWS, []], ids=["planted", "empty"])
def test_pipeline_end_to_end(spark, folder, rows):
    pq.write_table(make_arrow_table(LABELLED, rows), folder / "documents.parquet")
    assert_rows(
        corpus_pipeline.run(spark, str(folder)).select("doc_id"),
        [row[:1] for row in CLEAN_ROWS if rows],
    )


def test_all_stages_handle_null_and_empty_texts(spark, folder):
    docs_df = make_df(spark, LABELLED, [(1, None, None), (2, "", None)])
    doc_ids_per_stage = [
        sorted(collect_rows(stage(spark, docs_df, str(folder)).select("doc_id")))
        for _, stage in corpus_pipeline.STAGES
    ]
    assert doc_ids_per_stage == [[], [(1,)], *[[(1,), (2,)]] * 3]


def test_language_filter_keeps_texts_with_letters_when_corpus_is_unlabelled(
    spark, folder
):
    docs_df = make_df(spark, LABELLED, [(1, "words", None), (2, "42", None)])
    assert_rows(
        corpus_pipeline.keep_identified_languages(spark, docs_df, str(folder)),
        [(1, "words", None)],
    )
