"""Filter wide rows by key, using a Bloom filter to avoid shuffling non-matching rows.

The blocked Bloom filter is stored as a table of 64-bit words. It has at most `SIEVE_WORDS` rows regardless
of the number of keys, so it is always safe to broadcast. The false positive rate is low up to about ten
million keys. Beyond that it rises, which affects performance but never the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.operators.frames import get_unused_column_name
from pulselake.operators.joins import lookup_join

SIEVE_WORDS = 2**20


def flag_candidate_matches(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` that is true for every row whose key is in `keys_df`. False positives are possible.

    Null is treated as a regular key value. Key columns must have the same types on both sides.
    """
    hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    word_index = F.expr(f"{hash_sql} & {SIEVE_WORDS - 1}")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (32, 40, 48)
        )
    )
    index_col = get_unused_column_name(rows, "_word")
    bits_col = get_unused_column_name(rows, "_bits")
    bloom_filter_df = keys_df.groupBy(word_index.alias(index_col)).agg(
        F.bit_or(bitmask).alias(bits_col)
    )
    probed_df = rows.join(
        F.broadcast(bloom_filter_df), word_index == F.col(index_col), "left"
    )
    return probed_df.withColumn(
        flag_col,
        F.isnotnull(bits_col) & (F.col(bits_col).bitwiseAND(bitmask) == bitmask),
    ).drop(index_col, bits_col)


def split_candidate_matches(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose key may be in `keys_df` and those whose key definitely is not."""
    flag_col = get_unused_column_name(rows, "_maybe")
    flagged_df = flag_candidate_matches(rows, keys_df, keys, flag_col)
    return flagged_df.filter(flag_col).drop(flag_col), flagged_df.filter(
        ~F.col(flag_col)
    ).drop(flag_col)


def filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the `rows` whose key is in `keys_df`, which is read twice and should be materialized. Nulls never match.

    This lets the keys of a small batch filter a large history table during the scan.
    """
    candidates_df, _ = split_candidate_matches(rows, keys_df, keys)
    return lookup_join(
        candidates_df, keys_df.select(*keys).distinct(), keys, "left_semi"
    )


def exclude_keys(rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `rows` whose key is not in `keys_df`. Nulls never match. Both inputs are read twice."""
    candidates_df, unmatched_df = split_candidate_matches(rows, keys_df, keys)
    return unmatched_df.union(
        lookup_join(candidates_df, keys_df.select(*keys), keys, "left_anti")
    )
