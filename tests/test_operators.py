"""Test the operators against brute-force results on skewed random data, where one key has half the rows."""

import random
import statistics
import threading
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pulselake.operators import joins, sieve
from pulselake.operators.components import connected_components
from pulselake.operators.concurrent import run_concurrently
from pulselake.operators.copies import collapse_duplicates, expand_duplicates
from pulselake.operators.frames import (
    SchemaError,
    compute_checksum,
    conform_to_schema,
    require_columns,
)
from pulselake.operators.intervals import TimeBucketing, flag_covered, interval_join
from pulselake.operators.quantiles import (
    median_from_ranks,
    percentile_from_ranks,
    rank_values,
)
from pulselake.operators.ranking import (
    get_max_row_per_key,
    get_max_rows_with_ties,
    add_global_row_number,
    get_top_n_per_key,
)
from pulselake.operators.scans import (
    RunningAggregate,
    FrameEnd,
    as_of,
    add_running_aggregates,
)
from tests.expected import assert_rows, collect_rows
from tests.feeds import timestamp_at, make_df

PAIR = {"key": "bigint", "value": "bigint"}
POINT = {"key": "bigint", "time": "timestamp"}
INTERVAL = {"key": "bigint", "start_time": "timestamp", "end_time": "timestamp"}
KEYS = [0, 0, 0, 0, 1, 2, 3, None]
VALUES = [*range(-5, 25), None]
TIMES = [
    *(timestamp_at(half_hour * 1800) for half_hour in range(30)),
    timestamp_at(0.5),
    None,
]


def random_rows(seed: int, num_rows: int, *choices: list) -> list[tuple]:
    choose = random.Random(seed).choice
    return [tuple(map(choose, choices)) for _ in range(num_rows)]


def nulls_first_key(*values) -> list:
    return [(value is not None, value) for value in values]


PAIRS = random_rows(1, 200, KEYS, VALUES)
POINTS = random_rows(2, 150, KEYS, TIMES)
INTERVALS = random_rows(3, 40, KEYS, TIMES, TIMES)


def get_sorted_values(key: int | None) -> list[int]:
    return sorted(
        value for row_key, value in PAIRS if row_key == key and value is not None
    )


def find_containing_intervals(
    point: tuple, intervals: list[tuple], include_end: bool = True
) -> list[tuple]:
    key, time = point
    candidates = [
        interval[1:]
        for interval in intervals
        if None not in (*point, *interval) and interval[0] == key
    ]
    return [
        (start, end)
        for start, end in candidates
        if start <= time and (time <= end if include_end else time < end)
    ]


@pytest.fixture
def pairs(spark):
    return make_df(spark, PAIR, PAIRS).repartition(5)


@pytest.mark.parametrize(
    "wheel", [TimeBucketing(), TimeBucketing(600, 4), TimeBucketing(86_400, 1)], ids=str
)
@pytest.mark.parametrize("include_end", [True, False])
def test_interval_join_is_independent_of_time_bucketing(spark, wheel, include_end):
    points_df = make_df(spark, POINT, POINTS)
    intervals_df = make_df(spark, INTERVAL, INTERVALS)
    expected = [
        (*point, *interval)
        for point in POINTS
        for interval in find_containing_intervals(point, INTERVALS, include_end)
    ]
    assert_rows(
        interval_join(
            points_df, intervals_df, ["key"], include_end=include_end, wheel=wheel
        ),
        expected,
    )


def test_interval_anti_join_keeps_points_with_nulls(spark):
    unmatched_df = interval_join(
        make_df(spark, POINT, POINTS),
        make_df(spark, INTERVAL, INTERVALS),
        ["key"],
        how="left_anti",
    )
    assert_rows(
        unmatched_df,
        [point for point in POINTS if not find_containing_intervals(point, INTERVALS)],
    )


def test_very_long_interval_matches_each_point_once(spark):
    intervals = [(0, timestamp_at(-1.6e9), timestamp_at(2.5e11))]
    expected = [
        (*point, *interval)
        for point in POINTS
        for interval in find_containing_intervals(point, intervals)
    ]
    assert_rows(
        interval_join(
            make_df(spark, POINT, POINTS), make_df(spark, INTERVAL, intervals), ["key"]
        ),
        expected,
    )


def test_overlapping_intervals_do_not_duplicate_flagged_points(spark):
    flagged_df = flag_covered(
        make_df(spark, POINT, POINTS),
        make_df(spark, INTERVAL, INTERVALS),
        ["key"],
        "covered",
    )
    assert_rows(
        flagged_df,
        [
            (*point, bool(find_containing_intervals(point, INTERVALS)))
            for point in POINTS
        ],
    )


@pytest.mark.parametrize("block_width", [1, 4, 1000])
@pytest.mark.parametrize("backwards", [False, True])
def test_running_aggregates_are_independent_of_block_width(
    pairs, block_width, backwards
):
    result_df = add_running_aggregates(
        pairs.dropna(subset=["value"]).distinct(),
        ["key"],
        ["value"],
        F.floor(F.col("value") / block_width),
        backwards=backwards,
        total=RunningAggregate(F.sum, "value"),
        highest_before=RunningAggregate(F.max, "value", FrameEnd.PREVIOUS),
        lowest=RunningAggregate(F.min, "value", FrameEnd.END),
    )
    expected = []
    for key in set(KEYS):
        values = sorted(set(get_sorted_values(key)), reverse=backwards)
        for i, value in enumerate(values):
            expected.append(
                (
                    key,
                    value,
                    sum(values[: i + 1]),
                    max(values[:i], default=None),
                    min(values),
                )
            )
    assert_rows(result_df, expected)


def test_as_of_join_selects_latest_version_and_breaks_ties_by_max_value(spark):
    versions = random_rows(4, 40, KEYS, TIMES, [1, 2, 3])

    def get_version_as_of(key, time):
        candidates = [
            v[1:]
            for v in versions
            if None not in (key, time, *v) and v[0] == key and v[1] <= time
        ]
        return max(candidates, default=(None, None))

    schema = {"key": "bigint", "since": "timestamp", "owner": "bigint"}
    joined_df = as_of(
        make_df(spark, POINT, POINTS),
        make_df(spark, schema, versions),
        ["key"],
        "time",
        "since",
    )
    assert_rows(joined_df, [(*point, *get_version_as_of(*point)) for point in POINTS])


@pytest.mark.parametrize("nulls_match", [False, True])
def test_lookup_join_is_null_safe_only_when_enabled(spark, pairs, nulls_match):
    lookup_df = make_df(
        spark, {"key": "bigint", "name": "string"}, [(0, "hot"), (None, "unknown")]
    )
    expected_names = {0: "hot", None: "unknown" if nulls_match else None}
    joined_df = joins.lookup_join(
        pairs, lookup_df, ["key"], "left", nulls_match=nulls_match
    )
    assert_rows(
        joined_df, [(key, value, expected_names.get(key)) for key, value in PAIRS]
    )


@pytest.mark.parametrize("words", [1, sieve.SIEVE_WORDS])
def test_key_filtering_is_exact_even_with_saturated_bloom_filter(
    spark, pairs, monkeypatch, words
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", words)
    keys_df = make_df(
        spark,
        {"key": "bigint"},
        [[1], [1], [2], [None], *([key] for key in range(100, 600))],
    )
    assert_rows(
        sieve.filter_by_keys(pairs, keys_df, ["key"]),
        [pair for pair in PAIRS if pair[0] in (1, 2)],
    )
    assert_rows(
        sieve.exclude_keys(pairs, keys_df, ["key"]),
        [pair for pair in PAIRS if pair[0] not in (1, 2)],
    )


def test_bloom_filter_has_low_false_positive_rate_with_a_million_keys(spark):
    candidates_df, _ = sieve.split_candidate_matches(
        spark.range(2_000_000), spark.range(1_000_000), ["id"]
    )
    assert 1_000_000 <= candidates_df.count() < 1_005_000


@pytest.mark.parametrize("rows_per_tile", [1000, 3, 1])
def test_tiled_join_emits_each_pair_exactly_once(pairs, rows_per_tile):
    joined_df = joins.tiled_join(
        pairs.dropna().distinct(), ["key"], F.col("value") < 10, rows_per_tile
    )
    expected = {
        (k, a, b)
        for k in (0, 1, 2, 3)
        for a in get_sorted_values(k)
        for b in get_sorted_values(k)
        if a < 10 <= b
    }
    assert_rows(
        joined_df.select("key", F.col("left.value").alias("left"), "right.value"),
        expected,
    )


def test_join_cardinality_counts_matched_and_unmatched_rows(spark, pairs):
    right_df = make_df(spark, {"key": "bigint"}, [[0], [0], [7], [None]])
    hot_key_count = Counter(key for key, _ in PAIRS)[0]
    assert_rows(
        joins.compute_join_cardinality(pairs, right_df, ["key"]),
        [(len(PAIRS), 4, 2 * hot_key_count, len(PAIRS) - hot_key_count, 2)],
    )


def test_collapse_and_expand_round_trip(pairs):
    assert_rows(expand_duplicates(collapse_duplicates(pairs)), PAIRS)


def test_large_duplicate_count_is_expanded_across_multiple_tasks(spark):
    expanded_df = expand_duplicates(
        make_df(spark, {"key": "bigint", "copies": "bigint"}, [(1, 400_001)]), "nth"
    )
    totals_df = expanded_df.withColumn("task", F.spark_partition_id()).agg(
        F.sum("nth"), F.count_distinct("task") > 1
    )
    assert_rows(totals_df, [(sum(range(400_002)), True)])


def test_max_row_per_key_with_and_without_ties(pairs):
    max_by_key = {key: max(get_sorted_values(key)) for key in KEYS}
    assert_rows(get_max_row_per_key(pairs, ["key"], ["value"]), max_by_key.items())
    assert_rows(
        get_max_rows_with_ties(pairs, ["key"], "value"),
        [pair for pair in PAIRS if pair in max_by_key.items()],
    )


def test_top_n_per_key(pairs):
    expected = [
        (key, value, rank)
        for key in set(KEYS)
        for rank, value in enumerate(get_sorted_values(key)[::-1][:3], 1)
    ]
    assert_rows(
        get_top_n_per_key(pairs, ["key"], [F.desc("value")], 3, "place"), expected
    )


def test_global_row_numbers_are_consecutive_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbered_df = add_global_row_number(
        make_df(session, PAIR, PAIRS), ["key", "value"], "position"
    )
    sorted_pairs = sorted(PAIRS, key=lambda pair: nulls_first_key(*pair))
    assert_rows(numbered_df, [(n, *pair) for n, pair in enumerate(sorted_pairs, 1)])


def test_exact_quantiles(pairs):
    def compute_p90(values):
        return next(
            value
            for rank, value in enumerate(values, 1)
            if rank * 10 >= len(values) * 9
        )

    ranked_df = rank_values(pairs, ["key"], "value", block_width=4)
    quantiles_df = ranked_df.groupBy("key").agg(
        median_from_ranks("value"), percentile_from_ranks("value", 90)
    )
    assert_rows(
        quantiles_df,
        [
            (
                k,
                float(statistics.median(get_sorted_values(k))),
                compute_p90(get_sorted_values(k)),
            )
            for k in set(KEYS)
        ],
    )


def test_connected_components_on_chain_star_and_cycle(spark):
    chain = random.Random(5).sample(range(200), 200)
    star_edges = [(node, 399) for node in range(300, 400)]
    edges = [
        *zip(chain, chain[1:]),
        *star_edges,
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (500, 500),
    ]
    expected = [
        *((n, 0) for n in range(1, 200)),
        *((n, 300) for n in range(301, 400)),
        (-1, -3),
        (-2, -3),
    ]
    assert_rows(
        connected_components(make_df(spark, PAIR, edges), "key", "value"), expected
    )


def test_checksum_reflects_duplicates_and_null_positions_but_ignores_row_order(spark):
    def checksum(*rows):
        return compute_checksum(make_df(spark, PAIR, rows))

    assert checksum((1, 2), (3, 4)) == checksum((3, 4), (1, 2))
    assert checksum((1, 2), (1, 2)) != checksum((3, 4), (3, 4))
    assert checksum((1, None)) != checksum((None, 1))


def test_require_columns_reports_all_schema_errors(pairs):
    with pytest.raises(
        SchemaError,
        match="pairs: key is bigint, not string; a is missing; b is missing",
    ):
        require_columns(
            pairs, {"key": "string", "value": "bigint", "a": "int", "b": "int"}, "pairs"
        )


def test_conform_to_schema_casts_invalid_values_to_null(spark):
    df = make_df(
        spark,
        {"text": "string", "wide": "bigint", "surplus": "int"},
        [(" 7", 2**40, 0), ("x", 7, 0)],
    )
    assert collect_rows(
        conform_to_schema(df, {"wide": "int", "text": "int"}, "rows")
    ) == [(None, 7), (7, None)]


def test_run_concurrently_waits_for_other_steps_before_raising(spark):
    failure_event, results = threading.Event(), []

    def fail():
        failure_event.set()
        raise OSError("disk full")

    with pytest.raises(OSError, match="disk full"):
        run_concurrently(
            spark,
            fail,
            lambda: results.append(failure_event.wait() and spark.range(3).count()),
        )
    assert results == [3]
