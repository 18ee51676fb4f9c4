"""Tests for license scanning, using notices inserted at known positions."""

import random
import re

import pytest

from pulselake.llm import licenses
from pulselake.llm.license_templates import COMMON_LICENSES, Template
from pulselake.llm.licenses import WindowConfig, scan_licenses
from tests.expected import assert_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_numbered_documents_df,
    prose,
    find_python_plan_nodes,
    with_conflicting_columns,
    generate_words,
)

MIT_GRANT = max(
    (template.text for template in COMMON_LICENSES if template.license == "MIT"),
    key=len,
)


def test_detects_each_template_at_every_alignment_without_matching_similar_licenses(
    spark,
):
    rng, texts, expected = random.Random(1), [], []
    for license_id, text in COMMON_LICENSES:
        for offset in (0, 10, 11, 12):
            last_word = offset + len(re.findall(r"[^\W_]+", text)) - 1
            match = {
                "first_word": offset,
                "last_word": last_word,
                "license": license_id,
                "containment": 1.0,
            }
            expected.append((len(texts), [license_id], [match]))
            texts.append(
                " ".join(
                    [
                        *generate_words(rng, offset),
                        rng.choice([text, text.upper()]),
                        *generate_words(rng, offset),
                    ]
                )
            )
    assert_rows(scan_licenses(make_numbered_documents_df(spark, texts)), expected)


def test_containment_is_exact_and_does_not_combine_distant_fragments(spark):
    rng = random.Random(2)
    words = [f"w{n}" for n in range(52)]
    variants = [
        [*words[:20], "other", *words[21:]],
        [*words[:20], "two", "more", *words[20:]],
        words[:42],
        words[:41],
    ]
    fragmented = [*words[:26], *generate_words(rng, 200), *words[24:]]
    result_df = scan_licenses(
        make_numbered_documents_df(spark, map(" ".join, [*variants, fragmented])),
        [Template("X", " ".join(words))],
    )
    assert_rows(
        result_df.select("doc_id", "matches.containment"),
        enumerate([[47 / 50], [48 / 50], [40 / 50], [], []]),
    )


def test_detects_multiple_notices_in_long_text(spark):
    filler = prose(random.Random(3), 8_000)
    text = f"All rights reserved. {filler} {MIT_GRANT.replace('copy,', 'cpoy,')} {filler} CC BY-SA 4.0"
    [(detected_licenses,)] = collect_rows(
        scan_licenses(make_numbered_documents_df(spark, [text])).select("licenses")
    )
    assert detected_licenses == ["CC-BY-SA-4.0", "MIT", "all-rights-reserved"]


def test_edge_case_texts_and_incidental_mentions_do_not_match(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Rights, all reserved.",
        "The MIT campus has a license.",
        "Apache License, Version 1.1",
    ]
    assert_rows(
        scan_licenses(make_numbered_documents_df(spark, texts)),
        [(doc_id, [], []) for doc_id in range(len(texts))],
    )


def test_window_config_bounds_false_negative_rate_and_requires_overlap():
    config = WindowConfig()
    assert (1 - config.least_similarity) ** config.bands <= config.miss_chance
    with pytest.raises(ValueError, match="overlap"):
        WindowConfig(shingles=4, stride=4)


def test_handles_duplicates_null_ids_ties_conflicting_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, "One two three.")] * 2),
        "licenses",
        "words",
        "found",
        "needed",
    )
    templates = [
        Template("B", "one two three"),
        Template("A", "one two three"),
        Template("too short", "one two"),
    ]
    assert_rows(
        scan_licenses(docs_df, templates).select("doc_id", "licenses"),
        [(None, ["A", "B"])] * 2,
    )
    assert scan_licenses(make_numbered_documents_df(spark, [])).isEmpty()


def test_query_plan_has_no_python_nodes(spark, monkeypatch, capsys):
    monkeypatch.setattr(licenses, "materialize", lambda df: df)
    scan_licenses(
        spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    ).explain()
    assert not find_python_plan_nodes(capsys.readouterr().out)


def test_rejects_templates_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="characters in all"):
        scan_licenses(
            make_numbered_documents_df(spark, []), [Template("X", "word " * 200_000)]
        )
