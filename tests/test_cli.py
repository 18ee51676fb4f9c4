"""Tests for CLI commands, each run as if in a new process with no persistent metastore."""

import pyarrow.parquet as pq
import pytest

from pulselake.cli import main
from pulselake.quality.expectations import ExpectationError
from pulselake.storage.schemas import MESSAGE_FIELDS
from tests.feeds import (
    make_cdc_message,
    json_lines,
    write_landing_file,
    write_member_files,
)


@pytest.fixture
def run(spark, lakehouse, capsys):
    """Provide a helper that runs a command, drops the catalog entries and returns stdout with spaces removed."""
    settings = lakehouse.settings

    def run_command(*args) -> str:
        main(
            [*map(str, args), "--root", settings.root, "--database", settings.database]
        )
        if lakehouse.exists():
            spark.sql(f"DROP VIEW IF EXISTS {lakehouse.qualified('gym_summary')}")
            for table in (
                spark.sql(f"SHOW TABLES IN {settings.namespace}")
                .filter("NOT isTemporary")
                .collect()
            ):
                spark.sql(f"DROP TABLE {lakehouse.qualified(table.tableName)}")
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_batch_deployment_end_to_end(run, landing, tmp_path, monkeypatch):
    write_member_files(landing, 1)
    assert "|gym_summary|gold|view|0|0|" in run("setup")
    assert "|kafka_multiplex_bz|5|1|" in run("bronze", "--landing", landing)
    assert "silver_dropped" in run("diagnose", "--landing", landing)
    assert "|workout_bpm|silver|2|" in run(
        "silver-gold", "--landing", landing, "--as-of", "2000-01-01"
    )

    assert "under18" in run("show", "workout_bpm_summary")
    assert "aa:bb:cc:XX:XX:XX" in run("show", "gym_summary")
    assert "aa:bb:cc:00:00:01" in run("show", "gym_summary", "--groups", "admins")
    assert "Ada" not in run("show", "user_profile", "--clearance", "low")
    assert "|1|1|1|120.0|140.0|160.0|2|" in run("query", "session_bpm_stats")

    assert "aa:bb:cc:XX:XX:XX" in run("query", "gym_visit_exercise_minutes")
    assert "aa:bb:cc:00:00:01" in run("query", "silver_users", "--groups", "admins")
    run(
        "sql",
        "SELECT upper(mac_address) AS mac FROM users",
        "--output",
        tmp_path / "answer",
    )
    assert pq.read_table(tmp_path / "answer")["mac"].to_pylist() == [
        "AA:BB:CC:XX:XX:XX"
    ]
    assert "|kafka_multiplex_bz|bronze|5|" in run("compact", "kafka_multiplex_bz")
    # Dummy secret for testing only.
    monkeypatch.setenv("PULSELAKE_SECRET", "not a real secret")
    assert "|gym_summary|gold|1|" in run(
        "test-copy", "--to-database", "copy_of_a_batch_deployment"
    )

    run("export", tmp_path / "export")
    assert pq.read_table(tmp_path / "export")["mac_address"].to_pylist() == [
        "aa:bb:cc:XX:XX:XX"
    ]


def test_erase_removes_deleted_user_data(run, landing):
    write_member_files(landing, 1)
    write_member_files(landing, 2)
    write_landing_file(
        landing,
        "user_info_2.json",
        json_lines(MESSAGE_FIELDS, [make_cdc_message(2, "delete", 9)]),
    )
    assert "|workout_bpm_summary|gold|1|" in run(
        "pipeline", "--landing", landing, "--stream-users"
    )
    assert "|heart_rate|silver|4|" in run("heart-rate")
    assert "|heart_rate|4|2|2|" in run("erase")
    with pytest.raises(ValueError, match="filled by streams"):
        run("refresh")


def test_streaming_deployment_end_to_end(run, landing):
    for user_id in (1, 2):
        write_member_files(landing, user_id)
        audit_output = run(
            "stream", "--landing", landing, "--tables", "live_session_bpm", "users"
        )
        assert f"|live_session_bpm|support|{user_id}|" in audit_output
        assert f"|workout_bpm_summary|gold|{user_id}|" in run("refresh")
    assert run("show", "workout_bpm_summary").count("|120.0|140.0|160.0|2|") == 2
    assert "|120.0|140.0|160.0|2|" in run("show", "live_session_bpm")


def test_missing_root_exits_without_traceback(monkeypatch):
    monkeypatch.delenv("PULSELAKE_ROOT", raising=False)
    with pytest.raises(SystemExit, match="no root folder"):
        main(["setup"])


def test_unexpected_row_counts_fail_bronze_load(run, landing):
    write_member_files(landing, 1)
    with pytest.raises(ExpectationError, match="registered_users: expected 5, found 1"):
        run("bronze", "--landing", landing, "--expect-sets", 1)


def test_lists_queries_and_runs_query_on_snapshot(run, awkward, tmp_path):
    assert "gym_peak_occupancy" in run("queries")
    run(
        "query",
        "bronze_count_expectations",
        "--snapshot",
        awkward,
        "--output",
        tmp_path / "checks",
    )
    assert pq.read_table(tmp_path / "checks").num_rows == 5


def test_query_date_parameters_can_be_overridden(run, awkward):
    assert "under18" not in run(
        "query", "silver_user_bins", "--snapshot", awkward, "--as-of", "2100-01-01"
    )
    assert "true" not in run(
        "query",
        "users_merge_insert_only",
        "--snapshot",
        awkward,
        "--set",
        "pause=2100-01-01",
    )
    with pytest.raises(ValueError, match="no date named cut"):
        run("query", "silver_users", "--snapshot", awkward, "--set", "cut=2100-01-01")
