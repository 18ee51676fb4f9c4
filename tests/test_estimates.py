"""Tests for approximate aggregations against exact results."""

import bisect
import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pulselake.plans import estimates
from pulselake.queries.quality import approx_heavy_senders
from pulselake.queries.workouts import approx_active_devices, approx_bpm_percentiles
from tests.expected import collect_rows, run_reference_query
from tests.feeds import ORIGIN


def test_active_device_estimates_are_within_tolerance(spark, snapshot):
    devices_by_date = defaultdict(list)
    for device_id, time, *_ in collect_rows(
        run_reference_query("placed_readings", snapshot)
    ):
        devices_by_date[time.date()].append(device_id)

    actual = collect_rows(approx_active_devices(spark, snapshot))
    assert sorted(row[0] for row in actual) == sorted(devices_by_date)
    for date, reading_count, daily, weekly in actual:
        weekly_devices = {
            device_id
            for days_ago in range(7)
            for device_id in devices_by_date[date - dt.timedelta(days_ago)]
        }
        assert reading_count == len(devices_by_date[date])
        assert daily == pytest.approx(len(set(devices_by_date[date])), rel=0.05, abs=2)
        assert weekly == pytest.approx(len(weekly_devices), rel=0.05, abs=2)


def test_active_device_estimates_at_high_cardinality(spark):
    day = F.col("id") % 2
    readings_df = spark.range(400_000).select(
        (F.expr("id div 2") + day * 100_000).alias("device_id"),
        F.timestamp_seconds(ORIGIN + day * 86_400).alias("time"),
    )
    *_, daily, weekly = max(
        collect_rows(
            estimates.estimate_active_devices(
                estimates.build_daily_device_sketches(readings_df)
            )
        )
    )
    assert (daily, weekly) == pytest.approx((200_000, 300_000), rel=0.05)


def test_approx_percentiles_match_exact_ranks(spark, snapshot):
    group_by_user = {
        user_id: (age, gender)
        for user_id, age, gender, *_ in collect_rows(
            run_reference_query("silver_user_bins", snapshot)
        )
    }
    rates_by_group = defaultdict(list)
    for user_id, *_, rate in collect_rows(
        run_reference_query("silver_workout_bpm", snapshot)
    ):
        if user_id in group_by_user:
            rates_by_group[group_by_user[user_id]].append(rate)

    actual = collect_rows(approx_bpm_percentiles(spark, snapshot))
    assert len(actual) == len(rates_by_group)
    for age, gender, reading_count, *percentiles in actual:
        sorted_rates = sorted(rates_by_group[age, gender])
        assert reading_count == len(sorted_rates)
        for percent, rate in zip((5, 50, 95), percentiles, strict=True):
            assert (
                bisect.bisect_left(sorted_rates, rate) * 100
                < percent * reading_count
                <= bisect.bisect_right(sorted_rates, rate) * 100
            )


def assert_heavy_hitters(actual: list[tuple], messages: list[tuple]) -> None:
    sender_counts = Counter(message for message in messages if None not in message)
    topic_counts = Counter(topic for topic, _ in sender_counts.elements())
    assert {
        sender
        for sender, count in sender_counts.items()
        if count * 100 >= topic_counts[sender[0]]
    } <= {row[:2] for row in actual}
    for topic, key, estimate, total in actual:
        assert total == topic_counts[topic]
        assert sender_counts[topic, key] >= 0.008 * total
        assert abs(estimate - sender_counts[topic, key]) <= 0.002 * total


def test_heavy_sender_estimates_are_within_tolerance(spark, snapshot):
    messages = pq.read_table(
        f"{snapshot}/multiplex_messages.parquet", columns=["topic", "key"]
    )
    assert_heavy_hitters(
        collect_rows(approx_heavy_senders(spark, snapshot)), collect_rows(messages)
    )


def test_heavy_sender_estimates_with_more_keys_than_counters(spark):
    bucket = F.col("id") % 1000
    key = (
        F.when(bucket < 333, "flood")
        .when(bucket < 343, "heavy")
        .when(bucket < 350, "light")
    )
    messages_df = spark.range(0, 300_000, 1, 4).select(
        F.lit("bpm").alias("topic"),
        key.otherwise(F.col("id").cast("string")).alias("key"),
    )
    assert_heavy_hitters(
        collect_rows(estimates.find_heavy_senders(messages_df)),
        collect_rows(messages_df),
    )
