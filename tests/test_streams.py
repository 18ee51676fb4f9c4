"""Tests that streaming results do not depend on batch sizes, restarts or crashes."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest
from pyspark.errors import StreamingQueryException

from pulselake.jobs.bronze import run_bronze
from pulselake.jobs.production import (
    batch_job_lease,
    run_gold_refresh,
    run_summary_refresh,
)
from pulselake.queries.derived import DerivedTables
from pulselake.queries.replay import replay_stream, split_into_batches
from pulselake.sources.landing import with_partition_columns
from pulselake.storage.lakehouse import Lakehouse
from pulselake.storage.lease import LeaseHeldError
from pulselake.storage.schemas import MESSAGES_BZ, REGISTERED_USERS_BZ, USERS
from pulselake.storage.table import StreamOwnedError
from pulselake.streaming import base
from pulselake.streaming.alerts import AlertsStream
from pulselake.streaming.base import TableStream
from pulselake.streaming.pipeline import (
    STREAM_BY_TABLE,
    await_caught_up,
    run_streams,
    running_streams,
)
from pulselake.streaming.readings import (
    HeartRateStream,
    WearPeriodsStream,
    WindowsStream,
)
from pulselake.streaming.users import UsersStream
from tests.awkward import LOAD_TIMES
from tests.expected import assert_rows
from tests.failures import Outage, failing_writes
from tests.feeds import (
    AS_OF,
    MESSAGES,
    ORIGIN,
    REGISTRATIONS,
    timestamp_at,
    write_member_files,
    make_bronze_df,
    make_bpm_message,
    registration,
)
from tests.files import off_limits, list_data_files

DAY = 86_400

# The reference query that defines the expected final contents of each streaming table.
REFERENCE_QUERY_BY_TABLE = {
    "users": "stream_users_merge",
    "user_profile": "stream_user_profile_cdc",
    "heart_rate": "stream_heart_rate_dedup",
    "live_sessions": "stream_completed_workouts",
    "live_session_bpm": "stream_workout_bpm",
    "bpm_windows": "stream_bpm_windows",
    "wear_periods": "stream_wear_periods",
    "bpm_alerts": "stream_implausible_bpm_alerts",
}


def append_bronze_messages(
    lakehouse: Lakehouse, messages: list[tuple], night: int
) -> None:
    lakehouse.table(MESSAGES_BZ).append(
        with_partition_columns(
            make_bronze_df(lakehouse.spark, MESSAGES, messages, night)
        )
    )


def crash_before_commit(stream: TableStream) -> None:
    """Write the next micro-batch in full, then fail before Spark commits it to the checkpoint."""
    original_merge = stream.merge

    def merge_and_crash(batch_df, journal):
        original_merge(batch_df, journal)
        raise Outage("crashed after writing")

    stream.merge = merge_and_crash
    with pytest.raises(StreamingQueryException, match="crashed after writing"):
        stream.catch_up()


@pytest.fixture(scope="module")
def after_crash(spark, awkward):
    """Build each streaming table from three loads, replaying the second after a crash. Run in parallel to save time."""

    def run_stream(stream_cls: type[TableStream]):
        derived_tables = DerivedTables(spark, awkward)
        lakehouse = Lakehouse.scratch(spark, shard_ids=5, shard_days=2)
        if stream_cls is UsersStream:
            source_df = derived_tables.registrations
        else:
            source_df = with_partition_columns(derived_tables.messages)
            lakehouse.store(USERS, derived_tables.users)
        for batch_index, batch_df in enumerate(
            split_into_batches(
                source_df, [LOAD_TIMES[n].replace(tzinfo=dt.UTC) for n in (1, 4)]
            )
        ):
            lakehouse.table(stream_cls.default_source).append(batch_df)
            if batch_index == 1:
                crash_before_commit(stream_cls(lakehouse))
            stream_cls(lakehouse).catch_up()
        return lakehouse.read(stream_cls.target.name).toArrow()

    with ThreadPoolExecutor(len(STREAM_BY_TABLE)) as pool:
        return {
            table: pool.submit(run_stream, stream_cls)
            for table, stream_cls in STREAM_BY_TABLE.items()
        }


@pytest.fixture(scope="module")
def file_by_file(spark, awkward):
    """Build each streaming table from three single-file micro-batches, each containing rows from all loads."""

    def run_stream(stream_cls: type[TableStream]):
        derived_tables = DerivedTables(spark, awkward)
        lakehouse = Lakehouse.scratch(spark, max_files_per_trigger=1, shard_days=7)
        if stream_cls is not UsersStream:
            lakehouse.store(USERS, derived_tables.users)
        source_df = (
            derived_tables.registrations
            if stream_cls is UsersStream
            else derived_tables.messages
        )
        return replay_stream(
            stream_cls, lakehouse, source_df.repartition(3), pauses=()
        ).toArrow()

    with ThreadPoolExecutor(len(STREAM_BY_TABLE)) as pool:
        return {
            table: pool.submit(run_stream, stream_cls)
            for table, stream_cls in STREAM_BY_TABLE.items()
        }


@pytest.mark.parametrize(
    "stream", [HeartRateStream, WindowsStream, WearPeriodsStream, AlertsStream]
)
def test_batch_with_1970_reading_does_not_scan_intervening_days(lakehouse, stream):
    rates = enumerate([60.0, 250.0, 250.0, 250.0, 60.0] * 5)
    append_bronze_messages(
        lakehouse,
        [make_bpm_message(1, n // 5 * DAY + n, rate) for n, rate in rates],
        night=1,
    )
    count_before = stream(lakehouse).catch_up().count()
    with off_limits(
        list_data_files(lakehouse) - list_data_files(lakehouse, MESSAGES_BZ.name)
    ):
        append_bronze_messages(
            lakehouse,
            [make_bpm_message(1, -ORIGIN, 60.0), make_bpm_message(1, 9 * DAY, 60.0)],
            night=2,
        )
        result_df = stream(lakehouse).catch_up()
    assert result_df.count() == count_before + (0 if stream is AlertsStream else 2)


@pytest.mark.parametrize("reloads_expected", [False, True])
def test_file_deleted_mid_batch_fails_stream_unless_reloads_are_expected(
    spark, lakehouse, reloads_expected
):
    class SourceOverwritingStream(UsersStream):
        def merge(self, batch_df, journal):
            lakehouse.store(
                REGISTERED_USERS_BZ, make_bronze_df(spark, REGISTRATIONS, [])
            )
            super().merge(batch_df, journal)

    lakehouse.store(
        REGISTERED_USERS_BZ,
        make_bronze_df(spark, REGISTRATIONS, [registration(1, 100)]),
    )
    with (
        nullcontext()
        if reloads_expected
        else pytest.raises(StreamingQueryException, match="FILE_NOT_EXIST")
    ):
        SourceOverwritingStream(lakehouse, skip_replaced=reloads_expected).catch_up()


def test_late_reading_is_merged_into_enclosing_multi_day_wear_period(lakehouse):
    append_bronze_messages(
        lakehouse,
        [make_bpm_message(1, second, 60.0) for second in range(0, 5 * DAY + 1, 600)],
        night=1,
    )
    WearPeriodsStream(lakehouse).catch_up()
    append_bronze_messages(lakehouse, [make_bpm_message(1, DAY + 1, 60.0)], night=2)
    assert_rows(
        WearPeriodsStream(lakehouse).catch_up(),
        [(1, timestamp_at(0), timestamp_at(5 * DAY), 722)],
    )


def test_late_readings_create_and_split_alerts_despite_mid_batch_crash(lakehouse):
    append_bronze_messages(
        lakehouse,
        [make_bpm_message(1, day * DAY, 250.0) for day in (0, 1, 9, 30, 31)]
        + [make_bpm_message(2, 0, 20.0)],
        night=1,
    )
    assert_rows(
        AlertsStream(lakehouse).catch_up(),
        [(1, timestamp_at(0), timestamp_at(31 * DAY), 5, 250.0, 250.0)],
    )

    append_bronze_messages(
        lakehouse,
        [
            make_bpm_message(1, 5 * DAY, 70.0),
            make_bpm_message(2, -1, 30.0),
            make_bpm_message(2, -2, 230.0),
        ],
        night=2,
    )
    with failing_writes("bpm_alerts"), pytest.raises(
        StreamingQueryException, match="cannot write"
    ):
        AlertsStream(lakehouse).catch_up()
    expected = [
        (1, timestamp_at(9 * DAY), timestamp_at(31 * DAY), 3, 250.0, 250.0),
        (2, timestamp_at(-2), timestamp_at(0), 3, 20.0, 230.0),
    ]
    assert_rows(AlertsStream(lakehouse).catch_up(), expected)


def test_late_reading_merges_two_wear_periods(lakehouse):
    append_bronze_messages(
        lakehouse,
        [
            make_bpm_message(1, 0, 60.0),
            make_bpm_message(1, 1200, 60.0),
            make_bpm_message(1, 1801, 60.0),
        ],
        night=1,
    )
    assert WearPeriodsStream(lakehouse).catch_up().count() == 3
    append_bronze_messages(lakehouse, [make_bpm_message(1, 600, 60.0)], night=90)
    assert_rows(
        WearPeriodsStream(lakehouse).catch_up(),
        [
            (1, timestamp_at(0), timestamp_at(1200), 3),
            (1, timestamp_at(1801), timestamp_at(1801), 1),
        ],
    )


def test_max_files_per_trigger_does_not_split_a_load(spark):
    lakehouse = Lakehouse.scratch(spark, max_files_per_trigger=1)
    for device_id, night in [(100, 1), (200, 1), (300, 2)]:
        lakehouse.table(REGISTERED_USERS_BZ).append(
            make_bronze_df(spark, REGISTRATIONS, [registration(1, device_id)], night)
        )
    query = UsersStream(lakehouse).start()
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 2
    assert_rows(lakehouse.read("users").select("device_id"), [[200]])


def test_checkpoint_reset_does_not_duplicate_users(spark, lakehouse):
    lakehouse.store(
        REGISTERED_USERS_BZ,
        make_bronze_df(
            spark, REGISTRATIONS, [registration(1, 100), registration(None, 200)]
        ),
    )
    stream = UsersStream(lakehouse)
    stream.catch_up()
    stream.checkpoint += "-reset"
    assert_rows(stream.catch_up().select("user_id"), [[1], [None]])


def test_stream_compacts_target_table(spark, monkeypatch):
    monkeypatch.setattr(base, "BATCHES_PER_COMPACTION", 8)
    lakehouse = Lakehouse.scratch(spark, max_files_per_trigger=1)
    for night in range(8):
        append_bronze_messages(lakehouse, [make_bpm_message(1, night, 60.0)], night)
    result_df = HeartRateStream(lakehouse).catch_up()
    assert (result_df.count(), len(result_df.inputFiles())) == (8, 1)


def test_bronze_streams_ingest_each_file_once_and_block_batch_writes(
    lakehouse, landing
):
    write_member_files(landing, 1)
    for _ in range(2):
        run_streams(lakehouse, str(landing))
        assert lakehouse.read("kafka_multiplex_bz").count() == 5
    with pytest.raises(StreamOwnedError, match="belongs to a stream"):
        run_bronze(lakehouse, str(landing))


def test_gold_is_refreshed_while_continuous_streams_ingest_new_files(
    lakehouse, landing, tmp_path
):
    with running_streams(
        lakehouse, str(landing), ["users", "heart_rate"], interval="1 second"
    ) as queries:
        for user_id, prefix, refresh in (1, "", run_summary_refresh), (
            2,
            "_",
            run_gold_refresh,
        ):
            write_member_files(tmp_path, user_id)
            for finished_upload in list(tmp_path.iterdir()):
                finished_upload.rename(landing / f"{prefix}{finished_upload.name}")
            await_caught_up(queries)
            refresh(lakehouse, AS_OF)
            assert lakehouse.read("heart_rate").count() == 2 * user_id
            assert_rows(
                lakehouse.read("workout_bpm_summary").select("avg_bpm"),
                [[140.0]] * user_id,
            )
        assert all(query.isActive for query in queries)
        with pytest.raises(LeaseHeldError), batch_job_lease(lakehouse, "heart_rate"):
            pass
    assert not any(query.isActive for query in queries)
