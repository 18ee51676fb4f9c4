"""Tests for streaming exact deduplication, using in-memory grouping by full text as a reference."""

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pulselake.llm.exact_dedup import ExactDeduplicator
from tests.expected import assert_rows
from tests.failures import Outage
from tests.feeds import make_arrow_table
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)


def brute_force(rows: list[tuple]) -> list[tuple]:
    ids_by_text: dict[str, list[int]] = {}
    for doc_id, text in rows:
        ids_by_text.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(
            doc_id
        )
    return [
        (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]


@pytest.mark.parametrize("digest_bytes", [16, 1])
def test_duplicate_groups_are_exact_despite_hash_collisions(
    spark, tmp_path, digest_bytes
):
    rng = random.Random(1)
    long_text = "long " * 400_000
    texts = [
        *EDGE_CASE_TEXTS,
        "A b C d ",
        "a b c d ",
        "A b C d",
        long_text + "a",
        long_text + "b",
        long_text + "\n a",
        *["hot\ttext"] * 300,
    ]
    texts += [f"text{rng.choice([' ', '  '])}{rng.randrange(400)}" for _ in range(600)]
    rows = list(zip(rng.sample(range(-500, 2_000), len(texts)), texts, strict=True))
    source_path = tmp_path / "a+b 50%.parquet"
    pq.write_table(make_arrow_table(DOCUMENTS, rows), source_path, row_group_size=100)
    deduplicator = ExactDeduplicator(
        spark, str(source_path), digest_bytes=digest_bytes
    ).catch_up()
    assert_rows(deduplicator.verdicts(), brute_force(rows))


def test_state_persists_across_restarts_and_failures(spark, tmp_path):
    rows_per_file = [
        [(5, "a b"), (6, "c")],
        [(1, "a\nb"), (7, "d")],
        [(9, "a  b"), (8, "d")],
    ]
    source_dir = tmp_path / "source"
    state_dir = str(tmp_path / "state")
    source_dir.mkdir()

    class FailingDeduplicator(ExactDeduplicator):
        def _assign(self, batch_df, batch_id):
            super()._assign(batch_df, batch_id)
            raise Outage("crashed after writing")

    pq.write_table(
        make_arrow_table(DOCUMENTS, rows_per_file[0]), source_dir / "0.parquet"
    )
    with pytest.raises(StreamingQueryException, match="crashed after writing"):
        FailingDeduplicator(spark, str(source_dir), state_dir).catch_up()
    for file_index in (1, 2):
        pq.write_table(
            make_arrow_table(DOCUMENTS, rows_per_file[file_index]),
            source_dir / f"[{file_index}].parquet",
        )
    resumed = (
        ExactDeduplicator(spark, str(source_dir), state_dir, max_files_per_batch=2)
        .catch_up()
        .catch_up()
    )
    assert_rows(
        resumed.verdicts(),
        brute_force([row for file_rows in rows_per_file for row in file_rows]),
    )
    assert list((tmp_path / "state").rglob("*.sst"))
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_keeps_one_full_row_per_group_and_prefers_non_null_ids(spark):
    rows = [
        (2, "twice"),
        (2, "twice"),
        (None, "twice"),
        (None, "alone"),
        (2, "same id"),
        (4, None),
        (3, ""),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows),
        "_metadata",
        "_locator",
        "kept",
        "group",
        "id",
        "digest",
    )
    deduplicator = ExactDeduplicator.of_rows(docs_df).catch_up()
    expected_rows = [(2, "twice"), (None, "alone"), (2, "same id"), (3, "")]
    assert deduplicator.kept_rows().columns == docs_df.columns
    assert_rows(
        deduplicator.kept_rows(), [(*row, *["clash"] * 10) for row in expected_rows]
    )
    duplicates_df = (
        deduplicator.verdicts()
        .filter("NOT kept")
        .select("doc_id", "keep_id", "group_size")
    )
    assert_rows(duplicates_df, [(2, 2, 3), (None, 2, 3), (4, 3, 2)])


def test_empty_input_returns_no_rows(spark):
    deduplicator = ExactDeduplicator.of_rows(make_documents_df(spark, [])).catch_up()
    assert deduplicator.verdicts().isEmpty() and deduplicator.kept_rows().isEmpty()
