"""Tests for tables, merges, scratch space and leases."""

import os
import threading
import time
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from pulselake.operators.frames import SchemaError, compute_checksum
from pulselake.settings import Settings
from pulselake.storage.compaction import compact, collect_file_stats
from pulselake.storage.lakehouse import Lakehouse
from pulselake.storage.lease import LeaseHeldError, await_release, exclusive_run
from pulselake.storage.merges import (
    DELETED,
    append_load,
    apply_changes,
    compute_changes,
    delete_keys,
    insert_missing,
)
from pulselake.storage.schemas import SUPPORT, TableSpec
from pulselake.storage.scratch import create_scratch_folder, staged
from pulselake.storage.table import Table
from tests.expected import assert_rows
from tests.failures import task_failing_in_mid_write
from tests.feeds import ORIGIN, timestamp_at, make_df
from tests.files import off_limits, list_data_files

COLUMNS = {"id": "bigint", "load_time": "timestamp"}
UNSHARDED = TableSpec("plain", SUPPORT, COLUMNS)
SHARDED_BY_ID = TableSpec("by_id", SUPPORT, COLUMNS, shard_by="id")
SHARDED_BY_TIME = TableSpec("by_time", SUPPORT, COLUMNS, shard_by="load_time")
JANUARY = timestamp_at(0)
MARCH = timestamp_at(60 * 86_400)
MAY = timestamp_at(120 * 86_400)


@pytest.fixture(
    params=[UNSHARDED, SHARDED_BY_ID, SHARDED_BY_TIME], ids=lambda spec: spec.name
)
def table(request, lakehouse) -> Table:
    return lakehouse.table(request.param)


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, COLUMNS, values)


def get_input_files(table: Table) -> set[str]:
    return set(table.read().inputFiles())


def test_insert_missing_does_not_update_existing_keys(table, rows):
    table.replace(rows((1, JANUARY), (None, JANUARY)))
    for _ in range(2):
        insert_missing(
            table,
            rows((1, timestamp_at(1)), (None, timestamp_at(1)), (2, MARCH)),
            ["id"],
        )
        assert_rows(table.read(), [(1, JANUARY), (None, JANUARY), (2, MARCH)])


def test_apply_changes_upserts_and_deletes_idempotently(table, rows):
    old_rows = [(1, JANUARY), (2, JANUARY), (3, MAY)]
    new_rows = [(1, JANUARY), (2, MARCH), (4, MARCH)]
    table.replace(rows(*old_rows))
    for _ in range(2):
        apply_changes(table, compute_changes(rows(*old_rows), rows(*new_rows)), ["id"])
        assert_rows(table.read(), new_rows)


def test_apply_changes_can_delete_last_row(spark, table, rows):
    table.replace(rows((1, JANUARY)))
    apply_changes(
        table,
        make_df(spark, COLUMNS | {DELETED: "boolean"}, [(1, JANUARY, True)]),
        ["id"],
    )
    assert table.read().isEmpty()


def test_delete_keys_covers_all_shards_and_is_noop_on_rerun(spark, table, rows):
    table.replace(rows((1, JANUARY), (1, MAY), (2, JANUARY), (None, MARCH)))
    keys_df = make_df(spark, {"id": "bigint"}, [[1], [None]])
    delete_keys(table, keys_df, ["id"])
    assert_rows(table.read(), [(2, JANUARY), (None, MARCH)])
    files_after_delete = get_input_files(table)
    delete_keys(table, keys_df, ["id"])
    assert get_input_files(table) == files_after_delete


def test_merge_leaves_other_shards_untouched(lakehouse, rows):
    table = lakehouse.table(SHARDED_BY_TIME)
    table.replace(rows((1, JANUARY)))
    january_files = get_input_files(table)
    apply_changes(table, rows((2, MARCH)), ["id"])
    assert january_files < get_input_files(table)


def test_out_of_range_and_null_timestamps_map_to_two_shards(lakehouse, rows):
    out_of_range_rows = [
        (year, timestamp_at((year - 2023) * 365 * 86_400))
        for year in (1971, 1990, 2100, 5000, 9000)
    ]
    assert (
        len(
            lakehouse.table(SHARDED_BY_TIME).shards_holding(
                rows(*out_of_range_rows, (0, None))
            )
        )
        == 2
    )


@pytest.mark.parametrize("already_stored", [0, 1, 3])
def test_retried_load_appends_only_missing_rows(lakehouse, rows, already_stored):
    table = lakehouse.table(UNSHARDED)
    load_rows = [(1, MARCH), (1, MARCH), (None, MAY)]
    table.replace(rows((1, JANUARY), *load_rows[:already_stored]))
    files_before = get_input_files(table)
    append_load(table, rows(*load_rows))
    assert_rows(table.read(), [(1, JANUARY), *load_rows])
    assert (
        files_before == get_input_files(table)
        if already_stored == len(load_rows)
        else files_before < get_input_files(table)
    )


def test_compaction_rewrites_only_shards_with_excess_files(lakehouse, rows):
    table = lakehouse.table(SHARDED_BY_TIME)
    table.append(rows((0, MAY)))
    may_files = get_input_files(table)
    for row_id in range(3):
        table.append(rows((row_id, JANUARY)))
    compact(table, spare_files=1)
    assert len(get_input_files(table) - may_files) == 1
    assert_rows(table.read(), [(0, MAY), *((row_id, JANUARY) for row_id in range(3))])


def test_compaction_splits_large_shard_and_preserves_rows_on_failure(spark, lakehouse):
    table = lakehouse.table(UNSHARDED)
    table.append(
        spark.range(0, 60_000, 1, 12).selectExpr(
            "xxhash64(id) AS id", "timestamp(NULL) AS load_time"
        )
    )
    stats_before = collect_file_stats(table)
    checksum_before = compute_checksum(table.read())
    with task_failing_in_mid_write(UNSHARDED.name):
        compact(table, 200_000)
    assert collect_file_stats(table) == stats_before
    compact(table, 200_000)
    [file_stats] = collect_file_stats(table).values()
    assert (file_stats.count, compute_checksum(table.read())) == (
        3,
        checksum_before,
    ) and file_stats.largest_bytes < 200_000


def test_replace_failing_mid_write_preserves_old_rows_across_sessions(
    spark, lakehouse, table, rows
):
    old_rows = [(1, JANUARY), (500_000, MARCH)]
    table.replace(rows(*old_rows))
    with task_failing_in_mid_write(table.spec.name):
        table.replace(rows((2, JANUARY), (900_000, MAY)))
    assert_rows(table.read(), old_rows)
    spark.sql(f"DROP TABLE {table.name}")
    reopened_table = Lakehouse(spark.newSession(), lakehouse.settings).table(table.spec)
    assert_rows(reopened_table.read(), old_rows)
    table.replace(rows((2, JANUARY)))
    assert_rows(reopened_table.read(), [(2, JANUARY)])


@pytest.mark.parametrize(
    "spec", [SHARDED_BY_ID, SHARDED_BY_TIME], ids=lambda spec: spec.name
)
def test_small_batch_does_not_read_or_rewrite_other_shards(lakehouse, rows, spec):
    table = lakehouse.table(spec)
    existing_rows = [(day * 100_000, timestamp_at(day * 86_400)) for day in range(1, 9)]
    table.replace(rows(*existing_rows))
    batch_rows = [(1, timestamp_at(-ORIGIN)), (2_000_000, MAY)]
    with off_limits(list_data_files(lakehouse)):
        append_load(table, rows(*batch_rows))
        insert_missing(table, rows(*batch_rows), ["id"])
        apply_changes(table, rows(*batch_rows), ["id"])
    assert_rows(table.read(), existing_rows + batch_rows)


def test_replace_rejects_schema_mismatch_before_overwriting(spark, table, rows):
    table.replace(rows((1, JANUARY)))
    with pytest.raises(SchemaError, match="id is string"):
        table.replace(make_df(spark, COLUMNS | {"id": "string"}, [("1", JANUARY)]))
    assert table.read().count() == 1


def test_table_dropped_from_catalog_is_recovered(spark, lakehouse, table, rows):
    table.replace(rows((1, JANUARY), (2, MAY)))
    spark.sql(f"DROP TABLE {table.name}")
    assert_rows(lakehouse.table(table.spec).read(), [(1, JANUARY), (2, MAY)])


def test_table_keeps_shard_layout_when_settings_change(spark, lakehouse, rows):
    existing_rows = [(row_id, JANUARY) for row_id in range(10)]
    lakehouse.store(SHARDED_BY_ID, rows(*existing_rows))
    reopened_table = Lakehouse(spark, replace(lakehouse.settings, shard_ids=3)).table(
        SHARDED_BY_ID
    )
    insert_missing(reopened_table, rows(*existing_rows), ["id"])
    assert_rows(reopened_table.read(), existing_rows)


def test_staged_files_are_deleted_on_context_exit(rows):
    def input_files_exist(df) -> bool:
        return all(
            Path(file.removeprefix("file://")).exists() for file in df.inputFiles()
        )

    with staged(rows((1, JANUARY))) as completed_df:
        assert input_files_exist(completed_df)
    with pytest.raises(OSError, match="disk full"), staged(
        rows((1, JANUARY))
    ) as aborted_df:
        raise OSError("disk full")
    assert not input_files_exist(aborted_df) and not input_files_exist(completed_df)


def test_scratch_folder_is_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(checkpoint_dir).name in Path(create_scratch_folder(spark, "test")).parts


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )


def test_lease_is_renewed_while_held_and_locks_only_its_tables(spark, tmp_path):
    with exclusive_run(spark, str(tmp_path), ["a", "b"], lease_seconds=2):
        time.sleep(2.5)
        with pytest.raises(LeaseHeldError), exclusive_run(
            spark, str(tmp_path), ["b", "c"], lease_seconds=2
        ):
            pass
        with exclusive_run(spark, str(tmp_path), ["c"], lease_seconds=2):
            pass
    with exclusive_run(spark, str(tmp_path), ["b"]):
        pass


def test_await_release_blocks_until_lease_is_released(spark, tmp_path):
    waiter = threading.Thread(target=await_release, args=(spark, str(tmp_path), "a"))
    with exclusive_run(spark, str(tmp_path), ["a"]):
        waiter.start()
        waiter.join(1)
        assert waiter.is_alive()
    waiter.join(10)
    assert not waiter.is_alive()


def test_lease_of_killed_run_expires(spark, tmp_path):
    lease_file = tmp_path / "a.killed"
    lease_file.touch()
    os.utime(lease_file, (0, 0))
    await_release(spark, str(tmp_path), "a")
    with exclusive_run(spark, str(tmp_path), ["a"]):
        assert lease_file.exists()


def test_explicit_settings_override_environment_variables(monkeypatch):
    monkeypatch.setenv("PULSELAKE_ROOT", "/lake/")
    monkeypatch.setenv("PULSELAKE_ENV", "test")
    assert (
        Settings.from_environment(env=None).folder("tables")
        == "/lake/wristband_test/tables"
    )
    assert (
        Settings.from_environment(env="prod", catalog="main").namespace
        == "main.wristband_prod"
    )
    assert Settings.from_environment().max_files_per_trigger == 1000


def test_settings_reject_invalid_sql_identifiers():
    with pytest.raises(ValueError, match="plain SQL name"):
        Settings("/lake", database="a; DROP DATABASE b")
