"""Idempotent MERGE operations for plain Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.operators.copies import COPIES, collapse_duplicates, expand_duplicates
from pulselake.operators.frames import compute_checksum, union_by_name
from pulselake.operators.joins import lookup_join
from pulselake.operators.sieve import (
    filter_by_keys,
    split_candidate_matches,
    exclude_keys,
)
from pulselake.storage.scratch import cached
from pulselake.storage.table import Table, get_shard_folders

DELETED = "deleted"


def insert_missing(table: Table, rows: DataFrame, keys: Sequence[str]) -> None:
    """Append the `rows` whose key is not yet in the table. Expects one row per key; key matching is null-safe.

    Reads only the key columns of the shards that `rows` belong to, shuffles only candidate matches, and
    rewrites no existing files.
    """
    if not table.folders():
        table.append(rows)
        return
    with cached(rows) as batch_df:
        existing_keys_df, _ = split_candidate_matches(
            table.read_beside(batch_df).select(*keys), batch_df, keys
        )
        table.append(
            lookup_join(batch_df, existing_keys_df, keys, "left_anti", nulls_match=True)
        )


def _in_load_time_range(rows: DataFrame) -> Column:
    """Build a predicate that checks whether `load_time` is between the earliest and latest load times in `rows`."""
    load_time_micros = F.unix_micros("load_time")
    bounds = rows.agg(F.min(load_time_micros), F.max(load_time_micros)).first()
    return F.col("load_time").between(
        *(F.timestamp_micros(F.lit(bound).cast("bigint")) for bound in bounds)
    )


def append_load(table: Table, rows: DataFrame) -> None:
    """Append a load exactly once. Its rows have no key and may include duplicates, which are preserved.

    Loads are identified by `load_time` and looked up only in their target partitions. If those have no
    rows in that time range, this is a plain append. A fully written load is detected by its checksum.
    Individual rows are compared only after a partial write, in order to append the occurrences that
    are still missing.
    """
    existing_df = table.read_beside(rows).filter(_in_load_time_range(rows))
    rows = rows.select(*existing_df.columns)
    if existing_df.isEmpty():
        table.append(rows)
    elif compute_checksum(rows) != compute_checksum(existing_df):
        table.append(
            expand_duplicates(
                _except_all_counted(rows, existing_df).filter(F.col(COPIES) > 0)
            )
        )


def _except_all_counted(rows: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return each distinct row with its count in `rows` minus its count in `other_df`."""
    return collapse_duplicates(
        union_by_name(
            rows.withColumn(COPIES, F.lit(1)), other_df.withColumn(COPIES, F.lit(-1))
        )
    )


def compute_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the upserts and deletes that turn `old_df` into `new_df`, omitting unchanged rows."""
    diff_df = _except_all_counted(new_df.select(*old_df.columns), old_df).filter(
        F.col(COPIES) != 0
    )
    return diff_df.withColumn(DELETED, F.col(COPIES) < 0).drop(COPIES)


def apply_changes(table: Table, changes_df: DataFrame, keys: Sequence[str]) -> None:
    """Apply upserts and deletes: remove rows whose key is in `changes_df`, then insert the changes not marked `deleted`.

    `changes_df` has the table's columns and an optional `deleted` flag. It is read more than once and
    must not be a live query over the table. A row that moves to another shard needs a delete in its old
    shard. Only affected shards are read and rewritten; an unsharded table is rewritten in full.
    """
    is_upsert = ~F.col(DELETED) if DELETED in changes_df.columns else F.lit(True)
    if affected_shards := table.shards_holding(changes_df):
        unchanged_df = lookup_join(
            table.read(affected_shards),
            changes_df.select(*keys),
            keys,
            "left_anti",
            nulls_match=True,
        )
        table.replace(
            union_by_name(
                unchanged_df, changes_df.filter(is_upsert).select(*table.spec.columns)
            ),
            get_shard_folders(affected_shards),
        )


def delete_keys(table: Table, deletes_df: DataFrame, keys: Sequence[str]) -> None:
    """Delete rows from any shard whose key is in `deletes_df`, which must be materialized.

    Null keys never match. Only shards with matching rows are rewritten; if there are none, this is a no-op.
    """
    matched_df = filter_by_keys(table.read(), deletes_df, keys)
    if not matched_df.isEmpty():
        affected_shards = table.shards_holding(matched_df)
        table.replace(
            exclude_keys(table.read(affected_shards), deletes_df, keys),
            get_shard_folders(affected_shards),
        )
