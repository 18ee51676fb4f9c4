"""Tests for batch job idempotency, failure recovery and handling of missing inputs."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from pulselake.jobs import bronze, merges, production, silver_gold
from pulselake.jobs.erasure import erase_users
from pulselake.jobs.export import export_gym_summary
from pulselake.jobs.setup import SetupError, set_up, validate
from pulselake.jobs.summary_refresh import refresh_summary
from pulselake.plans.profiles import profile_changes
from pulselake.quality.audits import audit_tables
from pulselake.quality.expectations import CountCheck, ExpectationError, check_counts
from pulselake.quality.lineage import build_reconciliation_report, diagnose_lineage
from pulselake.queries.derived import DerivedTables
from pulselake.storage import schemas
from pulselake.storage.lakehouse import Lakehouse
from pulselake.storage.lease import LeaseHeldError
from tests.expected import assert_rows, collect_rows
from tests.failures import Outage, failing_writes, task_failing_in_mid_write
from tests.feeds import (
    AS_OF,
    MESSAGES,
    ORIGIN,
    REGISTRATIONS,
    timestamp_at,
    make_cdc_message,
    make_df,
    write_member_files,
    make_bronze_df,
    make_bpm_message,
    registration,
    make_session_messages,
)
from tests.files import off_limits, list_data_files


def row_counts(lakehouse: Lakehouse, *table_names: str) -> list[int | None]:
    return [count for _, _, count in collect_rows(audit_tables(lakehouse, table_names))]


def test_missing_objects_are_reported_and_not_treated_as_empty(
    spark, lakehouse, landing
):
    with pytest.raises(SetupError, match="database .* is missing"):
        validate(lakehouse)
    set_up(lakehouse)
    spark.sql(f"DROP TABLE {lakehouse.qualified('workout_bpm')}")
    spark.sql(f"DROP TABLE {lakehouse.qualified('completed_workouts')}")
    spark.sql(
        f"ALTER TABLE {lakehouse.qualified('users')} UNSET TBLPROPERTIES ('mask.mac_address')"
    )
    spark.sql(f"DROP FUNCTION {lakehouse.qualified('mask_mac_address')}")

    with pytest.raises(
        SetupError,
        match="completed_workouts, workout_bpm, the mask on users, the function mask_mac",
    ):
        validate(lakehouse)
    assert row_counts(lakehouse, "users", "workout_bpm", "gym_summary") == [
        0,
        None,
        None,
    ]
    assert (
        diagnose_lineage(build_reconciliation_report(lakehouse, str(landing)))
        .first()
        .status
        == "table_missing"
    )
    set_up(lakehouse)


def test_first_feed_failure_aborts_run(lakehouse, landing):
    write_member_files(landing, 1)
    with failing_writes("gym_logins_bz"), pytest.raises(Outage):
        production.run_landing_to_gold(lakehouse, str(landing), AS_OF)
    assert row_counts(
        lakehouse, "registered_users_bz", "kafka_multiplex_bz", "users"
    ) == [1, 0, 0]
    assert not bronze.bronze_is_current(lakehouse, str(landing))


def test_silver_failure_skips_gold_and_retry_resumes_after_bronze(lakehouse, landing):
    write_member_files(landing, 1)
    with failing_writes("workout_bpm"), pytest.raises(Outage):
        production.run_landing_to_gold(lakehouse, str(landing), AS_OF)
    assert row_counts(lakehouse, "users", "workout_bpm_summary") == [1, 0]
    loaded_files = lakehouse.read("kafka_multiplex_bz").inputFiles()
    assert all(
        "/topic=" in file and "/week_part=2023-2/" in file for file in loaded_files
    )

    production.run_landing_to_gold(lakehouse, str(landing), AS_OF)
    assert set(lakehouse.read("kafka_multiplex_bz").inputFiles()) == set(loaded_files)
    expected_summary = (
        1,
        1,
        1,
        "18-34",
        "F",
        "Oldtown",
        "North",
        120.0,
        140.0,
        160.0,
        2,
    )
    assert_rows(lakehouse.read("workout_bpm_summary"), [expected_summary])

    write_member_files(landing, 2)
    assert not bronze.bronze_is_current(lakehouse, str(landing))


def test_missing_landing_directory_does_not_truncate_bronze(lakehouse, landing):
    write_member_files(landing, 1)
    audit_rows = collect_rows(bronze.run_bronze(lakehouse, str(landing)))
    with pytest.raises(FileNotFoundError, match="typo"):
        bronze.run_bronze(lakehouse, f"{landing}-typo")
    assert_rows(bronze.audit_bronze(lakehouse), audit_rows)


def test_lease_prevents_concurrent_runs(lakehouse, landing):
    with production.batch_job_lease(lakehouse), pytest.raises(LeaseHeldError):
        production.run_landing_to_gold(lakehouse, str(landing), AS_OF)


def test_count_checks_raise_with_all_mismatches_when_fail_is_set(spark):
    tables = {
        "messages": make_bronze_df(
            spark,
            MESSAGES,
            [make_bpm_message(100, 0, 60.0), *make_session_messages(1, 0, 9)],
        )
    }
    checks = [
        CountCheck(topic, "messages", 1, f"topic = '{topic}'")
        for topic in ("bpm", "workout", "user_info")
    ]
    assert_rows(
        check_counts(tables.get, checks).select("difference", "passed"),
        [(0, True), (1, False), (-1, False)],
    )
    with pytest.raises(
        ExpectationError,
        match="^workout: expected 1, found 2; user_info: expected 1, found 0$",
    ):
        check_counts(tables.get, checks, fail=True)


def test_registration_merge_is_idempotent(spark, lakehouse):
    first_batch = [registration(1, 100)]
    second_batch = [
        registration(1, 999, seconds=9),
        registration(2, 200),
        registration(2, 201),
    ]
    for batch in (first_batch, second_batch, second_batch):
        merges.merge_new_users(lakehouse, make_bronze_df(spark, REGISTRATIONS, batch))
    assert_rows(
        lakehouse.read("users").select("user_id", "device_id"), [(1, 100), (2, 201)]
    )


@pytest.mark.parametrize("shard_ids", [1, 100])
def test_stale_cdc_events_do_not_overwrite_updates_or_undo_deletes(spark, shard_ids):
    lakehouse = Lakehouse.scratch(spark, shard_ids=shard_ids)
    first_batch = [
        make_cdc_message(1, "update", 9, "Newtown"),
        make_cdc_message(2, "delete", 9),
        make_cdc_message(3, "new", 0),
    ]
    late_batch = [
        make_cdc_message(1, "new", 0),
        make_cdc_message(2, "new", 0),
        make_cdc_message(3, "delete", 9),
    ]
    for batch in (first_batch, late_batch, first_batch):
        merges.merge_profile_changes(
            lakehouse, profile_changes(make_bronze_df(spark, MESSAGES, batch))
        )
    assert_rows(
        lakehouse.read("user_profile").select("user_id", "city"), [(1, "Newtown")]
    )


def test_refresh_reads_and_rewrites_only_affected_partitions_and_is_idempotent(
    spark, lakehouse
):
    def run_refresh(load_number: int, registrations: list, messages: list) -> None:
        batch_dfs = make_bronze_df(
            spark, REGISTRATIONS, registrations, load_number
        ), make_bronze_df(spark, MESSAGES, messages, load_number)
        refresh_summary(lakehouse, *batch_dfs, AS_OF)

    def make_workout_messages(user_id: int, day: int) -> list[tuple]:
        return [
            *make_session_messages(user_id, day * 86_400, day * 86_400 + 50, day),
            make_bpm_message(user_id, day * 86_400 + 10, 90.0),
        ]

    user_ids = (1, 2, 200_000, 400_000)
    history = [
        m
        for user_id in user_ids
        for day in range(4)
        for m in (
            make_cdc_message(user_id, "new", 0),
            *make_workout_messages(user_id, day),
        )
    ]
    run_refresh(1, [registration(user_id, user_id) for user_id in user_ids], history)
    affected_partitions = ("shard=0", f"shard={ORIGIN // 86_400}")
    with off_limits(
        file
        for file in list_data_files(lakehouse)
        if file.parent.name not in affected_partitions
    ):
        run_refresh(
            2,
            [],
            [
                make_bpm_message(1, 20, 110.0),
                make_bpm_message(1, -ORIGIN, 70.0),
                make_cdc_message(2, "delete", 5),
            ],
        )
        files_after_refresh = list_data_files(lakehouse)
        run_refresh(
            2,
            [],
            [
                make_bpm_message(1, 20, 110.0),
                make_bpm_message(1, -ORIGIN, 70.0),
                make_cdc_message(2, "delete", 5),
            ],
        )
        assert list_data_files(lakehouse) == files_after_refresh
    assert lakehouse.read("workout_bpm_summary").filter("user_id = 2").isEmpty()
    with off_limits(list_data_files(lakehouse, "summary_readings")):
        run_refresh(3, [], [make_cdc_message(2, "new", 9, "Newtown")])
    expected = {
        (user_id, day): ("Newtown" if user_id == 2 else "Oldtown", 90.0)
        for user_id in user_ids
        for day in range(4)
    }
    summary_df = lakehouse.read("workout_bpm_summary").select(
        "user_id", "session_id", "city", "avg_bpm"
    )
    assert_rows(
        summary_df,
        [
            key + values
            for key, values in (expected | {(1, 0): ("Oldtown", 100.0)}).items()
        ],
    )


def test_erasure_preserves_shared_device_readings_and_recovers_from_failure(
    spark, lakehouse
):
    user_rows = [
        (1, 100, None, timestamp_at(0)),
        (2, 200, None, timestamp_at(0)),
        (3, 200, None, timestamp_at(0)),
    ]
    lakehouse.store(schemas.USERS, make_df(spark, schemas.USERS.columns, user_rows))
    silver_gold.rebuild_heart_rate(
        lakehouse,
        make_bronze_df(
            spark, MESSAGES, [make_bpm_message(d, 0, 60.0) for d in (100, 200, None)]
        ),
    )
    deleted_users_df = make_df(spark, {"user_id": "bigint"}, [[1], [2]])

    with task_failing_in_mid_write("heart_rate"):
        erase_users(lakehouse, deleted_users_df)
    report_df = erase_users(lakehouse, deleted_users_df).filter("rows_erased > 0")
    assert_rows(report_df, [("heart_rate", 3, 1, 2), ("users", 3, 2, 1)])
    assert_rows(lakehouse.read("heart_rate").select("device_id"), [[200], [None]])
    assert erase_users(lakehouse, deleted_users_df).filter("rows_erased > 0").isEmpty()


def test_export_is_sorted_across_files_and_never_overwrites(spark, awkward, tmp_path):
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    exported_df = export_gym_summary(
        DerivedTables(no_coalesce_session, awkward).counted_gym_summary,
        str(tmp_path / "export"),
    )

    files = sorted((tmp_path / "export").glob("*.parquet"))
    positions = [
        position
        for file in files
        for position in pq.read_table(file)["position"].to_pylist()
    ]
    assert len(files) > 1
    assert positions == list(range(1, exported_df.count() + 1))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        export_gym_summary(exported_df.drop("position"), str(tmp_path / "export"))
