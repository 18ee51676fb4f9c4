"""Tests for full-table queries against reference SQL, independent implementations and held-out labels."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from pulselake.llm import queries, statements
from pulselake.llm.bpe import Tokenizer
from tests.expected import assert_rows, collect_rows, strip_time_zones
from tests.llm.corpus import tiktoken_encoder

REFERENCE_SQL_BY_QUERY = {
    queries.exact_duplicates: statements.EXACT_DUPLICATES,
    queries.benchmark_contamination: statements.BENCHMARK_CONTAMINATION,
    queries.near_duplicates: statements.NEAR_DUPLICATES,
    queries.archived_pages: statements.ARCHIVED_PAGES,
}
QUERIES_WITHOUT_REFERENCE_SQL = (
    queries.document_likelihoods,
    queries.token_round_trips,
    queries.license_notices,
    queries.quality_scores,
    queries.page_texts,
    queries.document_languages,
)


@pytest.fixture(scope="module")
def database(spark, realistic):
    """Yield a DuckDB connection with the input tables and each query's result registered under the query name."""
    with ThreadPoolExecutor(4) as pool:
        futures = {
            query.__name__: pool.submit(query, spark, realistic)
            for query in (*REFERENCE_SQL_BY_QUERY, *QUERIES_WITHOUT_REFERENCE_SQL)
        }
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark", "labels"):
            connection.read_parquet(f"{realistic}/{table}.parquet").create_view(table)
        for name, future in futures.items():
            connection.register(name, future.result().toArrow())
        yield connection


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_query_matches_reference_sql(database, query):
    actual, expected = (
        database.sql(sql).to_arrow_table()
        for sql in (f"FROM {query.__name__}", REFERENCE_SQL_BY_QUERY[query])
    )
    assert strip_time_zones(actual).schema == strip_time_zones(expected).schema
    assert_rows(actual, collect_rows(expected))


@pytest.mark.parametrize(
    ("result", "folds", "fold"),
    [
        ("document_likelihoods", 10, 0),
        ("quality_scores", 3, 1),
        ("document_languages", 4, 2),
    ],
)
def test_every_document_is_scored_with_correct_held_out_flag(
    database, result, folds, fold
):
    doc_ids = [
        doc_id for (doc_id,) in database.sql("SELECT doc_id FROM documents").fetchall()
    ]
    expected = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % folds == fold) for doc_id in doc_ids
    ]
    assert_rows(
        database.sql(f"SELECT doc_id, held_out FROM {result}").to_arrow_table(),
        expected,
    )


def test_language_model_beats_unigram_baseline_on_held_out_documents(database):
    win_rate_sql = (
        "SELECT avg((score > base_score)::INT) FROM document_likelihoods WHERE held_out"
    )
    assert database.sql(win_rate_sql).fetchall()[0][0] > 0.9


def test_quality_model_has_high_held_out_recall_for_both_classes(database):
    recall_sql = "SELECT avg((predicted = quality)::INT) FROM quality_scores NATURAL JOIN labels WHERE held_out"
    assert min(database.sql(f"{recall_sql} GROUP BY quality").fetchall())[0] > 0.9


def test_language_detection_has_high_held_out_accuracy(database):
    accuracy_sql = "SELECT avg((lang_pred = lang)::INT) FROM document_languages NATURAL JOIN documents WHERE held_out"
    assert database.sql(accuracy_sql).fetchall()[0][0] > 0.98


def test_token_digests_match_tiktoken(database):
    encode = tiktoken_encoder(Tokenizer.from_file())
    expected = []
    for doc_id, text in database.sql(
        "SELECT doc_id, coalesce(text, '') FROM documents"
    ).fetchall():
        digests = (
            hashlib.sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, encode(text))), text)
        )
        expected.append((doc_id, len(encode(text)), *digests))
    assert_rows(database.sql("FROM token_round_trips").to_arrow_table(), expected)


def test_detects_license_notices_without_false_positives(database):
    phrases_sql = """(VALUES ('MIT', 'under the MIT License'), ('Apache-2.0', 'Apache License, Version 2.0'),
        ('GPL-3.0', 'General Public License, version 3'), ('CC-BY-NC-4.0', 'CC BY-NC 4.0'),
        ('all-rights-reserved', 'All rights reserved')) AS wordings (license, wording)"""
    expected_sql = f"SELECT doc_id, license FROM documents JOIN {phrases_sql} ON contains(text, wording)"
    expected = database.sql(expected_sql).fetchall()
    assert expected
    assert_rows(
        database.sql(
            "SELECT doc_id, unnest(licenses) FROM license_notices"
        ).to_arrow_table(),
        expected,
    )


def test_text_extraction_preserves_visible_letters_in_order(database):
    strip_pattern = r"(?s)<head>.*?</head>|<!--.*?-->|<[^>]*>|&#?\w+;|[^\pL]"
    expected = database.sql(
        f"SELECT page_id, regexp_replace(html, '{strip_pattern}', '', 'g') FROM pages"
    ).fetchall()
    actual = database.sql(
        r"SELECT page_id, regexp_replace(text, '[^\pL]', '', 'g') FROM page_texts"
    ).to_arrow_table()
    assert_rows(actual, expected)
