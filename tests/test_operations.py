"""Test compaction, pseudonymised copies, relayed message merges and recovery from failed rebuilds."""

from collections import Counter

import pytest

from pulselake.governance.masks import read_masked_table
from pulselake.governance.policy import PERSONAL_DATA
from pulselake.governance.tags import get_column_tags
from pulselake.jobs.bronze import merge_relayed
from pulselake.jobs.production import run_compaction, run_landing_to_gold
from pulselake.queries.operations import (
    bronze_compaction_job,
    failed_rebuild_recovery_job,
)
from pulselake.queries.privacy import pseudonymised_test_copy_job
from pulselake.session import SESSION_DEFAULTS, tuned_for_rebuilds
from pulselake.sources.snapshot import Snapshot
from pulselake.storage.lakehouse import Lakehouse
from pulselake.storage.progress import resuming
from pulselake.storage.schemas import MESSAGES_BZ, SUPPORT, TableSpec
from pulselake.storage.table import Table
from pulselake.streaming.readings import WindowsStream
from tests.expected import assert_rows, collect_rows, run_reference_query
from tests.failures import Outage, failing_writes, task_failing_in_mid_write
from tests.feeds import AS_OF, write_member_files

FIRST, BETWEEN, LAST = (
    TableSpec(name, SUPPORT, {"id": "bigint"})
    for name in ("step_1", "step_2", "step_3")
)


def test_compaction_writes_one_file_per_small_partition_and_preserves_rows(
    spark, snapshot
):
    actual = collect_rows(bronze_compaction_job(spark, snapshot))
    expected = [
        row[:3]
        for row in collect_rows(
            run_reference_query("multiplex_partition_reload", snapshot)
        )
    ]
    assert Counter(row[:3] for row in actual) == Counter(expected)
    for *_, loads, files_before, bytes_before, files_after, largest_bytes in actual:
        assert files_before >= loads and files_after == 1
        assert (
            0 < largest_bytes < bytes_before if files_before > 1 else largest_bytes == 0
        )


def test_compaction_rejects_streaming_source_table(lakehouse):
    WindowsStream(lakehouse).catch_up()
    with pytest.raises(ValueError, match="a stream follows"):
        run_compaction(lakehouse, MESSAGES_BZ)


def test_pseudonymised_copy_preserves_per_user_metrics(spark, snapshot):
    users, summary = (
        collect_rows(run_reference_query(name, snapshot))
        for name in ("silver_users", "gold_workout_bpm_summary")
    )
    visit_counts = Counter(
        run_reference_query("gold_gym_summary", snapshot)["mac_address"].to_pylist()
    )
    recordings = {
        user_id: [row[-1] for row in summary if row[0] == user_id]
        for user_id, *_ in users
    }
    expected = [
        (user_id, len(recordings[user_id]), sum(recordings[user_id]), visit_counts[mac])
        for user_id, _, mac, _ in users
    ]
    actual = pseudonymised_test_copy_job(spark, snapshot).toArrow()
    assert_rows(actual.drop_columns(["user_id", "device_id", "mac_address"]), expected)
    for index, column in enumerate(("user_id", "device_id", "mac_address")):
        originals = {row[index] for row in users}
        pseudonyms = set(actual[column].to_pylist())
        assert len(pseudonyms) == len(originals) and pseudonyms & originals <= {None}


def test_merge_relayed_is_idempotent(spark, lakehouse, awkward):
    inserted_counts = [
        merge_relayed(lakehouse, Snapshot(spark, awkward).relayed).count()
        for _ in range(2)
    ]
    assert inserted_counts == [lakehouse.read(MESSAGES_BZ.name).count(), 0] != [0, 0]


def test_new_session_reads_previous_rows_masks_and_tags_after_failed_rebuild(
    spark, lakehouse, landing
):
    write_member_files(landing, 1)
    run_landing_to_gold(lakehouse, str(landing), AS_OF)
    write_member_files(landing, 2)
    with task_failing_in_mid_write("users"):
        run_landing_to_gold(lakehouse, str(landing), AS_OF)
    reader = Lakehouse(spark.newSession(), lakehouse.settings)
    for name in ("users", "gym_summary"):
        assert_rows(
            read_masked_table(reader, name, []).select("mac_address"),
            [["aa:bb:cc:XX:XX:XX"]],
        )
    assert get_column_tags(reader, "users") == PERSONAL_DATA["users"]


@pytest.fixture
def written(monkeypatch) -> list[str]:
    """Record the table name at the start of each `Table.replace` call."""
    table_names, original_replace = [], Table.replace

    def replace_spy(table: Table, *args, **kwargs):
        table_names.append(table.spec.name)
        original_replace(table, *args, **kwargs)

    monkeypatch.setattr(Table, "replace", replace_spy)
    return table_names


def run_checkpointed_copy(
    lakehouse: Lakehouse, input_version: str, num_rows: int
) -> int:
    with resuming(lakehouse, input_version) as run:
        return run.store(
            LAST, run.checkpoint(BETWEEN, run.store(FIRST, run.spark.range(num_rows)))
        ).count()


@pytest.fixture
def interrupted(lakehouse) -> Lakehouse:
    """Return a lakehouse where a single-row run failed while writing its last table."""
    with failing_writes(LAST.name), pytest.raises(Outage):
        run_checkpointed_copy(lakehouse, "monday", 1)
    return lakehouse


def test_new_session_resumes_only_failed_runs(spark, interrupted):
    assert (
        run_checkpointed_copy(
            Lakehouse(spark.newSession(), interrupted.settings), "monday", 2
        )
        == 1
    )
    assert interrupted.read(BETWEEN.name).count() == 0
    assert run_checkpointed_copy(interrupted, "monday", 3) == 3


def test_failed_run_is_not_resumed_when_input_version_changes(interrupted):
    assert run_checkpointed_copy(interrupted, "tuesday", 2) == 2


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_run_is_not_resumed_when_completed_table_changes(
    spark, interrupted, write
):
    write(interrupted.table(FIRST), spark.range(5))
    assert run_checkpointed_copy(interrupted, "monday", 2) == 2


def test_rebuild_respects_and_restores_session_config(spark):
    overridden_key = "spark.sql.maxConcurrentOutputFileWriters"
    unset_key = "spark.sql.parquet.outputTimestampType"
    session = spark.newSession()
    session.conf.set(overridden_key, "1")
    session.conf.unset(unset_key)
    with pytest.raises(Outage), tuned_for_rebuilds(session):
        assert (session.conf.get(overridden_key), session.conf.get(unset_key)) == (
            "1",
            SESSION_DEFAULTS[unset_key],
        )
        raise Outage("cannot go on")
    assert (session.conf.get(overridden_key), session.conf.get(unset_key, None)) == (
        "1",
        None,
    )
