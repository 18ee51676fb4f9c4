"""Test physical plan properties that matter at scale but do not show up in results on small data."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.operators.copies import expand_duplicates, expand_duplicates_sql
from pulselake.plans import workouts
from pulselake.plans.readings import heart_rate
from pulselake.queries.derived import DerivedTables
from pulselake.queries.index import discover_queries
from pulselake.sources.landing import with_partition_columns
from pulselake.storage.schemas import MESSAGES_BZ

# Queries with joins or windows that materialise no intermediate results, so one plan covers all their work.
LAZY_QUERIES = (
    "approx_bpm_percentiles",
    "bpm_device_owner",
    "bpm_reading_funnel",
    "daily_resting_heart_rate",
    "demographic_bpm_cube",
    "device_vendor_quality",
    "gym_peak_occupancy",
    "gym_visit_exercise_minutes",
    "gym_weekly_usage",
    "heart_rate_recovery",
    "late_arrival_report",
    "latest_workout_event",
    "offset_gap_audit",
    "overlapping_gym_visits",
    "registration_cohort_retention",
    "reidentification_risk",
    "session_bpm_stats",
    "session_demographics_as_of",
    "session_heart_rate_zones",
    "sessions_outside_gym",
    "top_exercisers_per_gym",
    "workout_streaks",
)


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with automatic broadcast joins disabled to simulate planning for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    # Disable AQE so that reused exchanges appear in the plan before execution.
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return session


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_scales_to_large_skewed_data(cluster, realistic, plan_of, name):
    plan = plan_of(discover_queries()[name](cluster, realistic))
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython|collect_list|collect_set",
        plan,
    )
    topics = re.findall(r"PushedFilters: .*EqualTo\(topic,(\w+)\)", plan)
    assert len(topics) == len(set(topics)), "a topic is parsed twice"
    pre_shuffle_stages = [
        fragment.rpartition("Exchange ")[2]
        for fragment in plan.split("multiplex_messages")[:-1]
    ]
    assert all(
        "Aggregate(" in stage for stage in pre_shuffle_stages
    ), "copies of a message reach a shuffle"


def test_heart_rate_scan_uses_predicate_pushdown_and_column_pruning(
    cluster, realistic, plan_of
):
    plan = plan_of(DerivedTables(cluster, realistic).heart_rate)
    assert "EqualTo(topic,bpm)" in plan
    assert "ReadSchema: struct<value:string,topic:string>" in plan
    assert "Exchange" not in plan


def test_topic_filter_prunes_bronze_partitions(spark, awkward, lakehouse, plan_of):
    bronze_df = lakehouse.store(
        MESSAGES_BZ, with_partition_columns(DerivedTables(spark, awkward).messages)
    )
    assert re.search(
        r"PartitionFilters: \[.*topic#\d+ = bpm", plan_of(heart_rate(bronze_df))
    )


def test_hot_device_keys_are_partitioned_by_time_bucket(cluster, realistic, plan_of):
    tables = DerivedTables(cluster, realistic)
    assert re.search(r"hashpartitioning\(device_id#\w+, pmod", plan_of(tables.summary))
    assert re.search(
        r"hashpartitioning\(mac_address#\w+, pmod", plan_of(tables.counted_gym_summary)
    )


@pytest.fixture(scope="module")
def adaptive_cluster(spark):
    """Return a session with AQE and partition coalescing, but no automatic broadcast joins."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def rows_per_task(df: DataFrame) -> list[int]:
    # Hash every column so the optimizer cannot prune the work being measured.
    tasks_df = df.select(
        F.spark_partition_id().alias("task"), F.hash(*df.columns).alias("hash")
    )
    return [
        row["count"]
        for row in tasks_df.groupBy("task")
        .agg(F.count("*").alias("count"), F.max("hash"))
        .collect()
    ]


@pytest.mark.parametrize(
    ("pair_up", "distinct_times"),
    [
        (workouts.completed_workouts, 4000),
        (workouts.listed_workouts, 4000),
        (workouts.listed_workouts, 1),
        (lambda events_df: workouts.pair_sessions_within(events_df, 86_400), 4000),
    ],
)
def test_each_task_produces_under_a_quarter_of_hot_key_pairs(
    adaptive_cluster, pair_up, distinct_times
):
    events_df = adaptive_cluster.range(4000).selectExpr(
        "1L AS user_id",
        "1 AS workout_id",
        "1 AS session_id",
        f"timestamp_seconds(id % {distinct_times}) AS time",
        "if(id < 2000, 'start', 'stop') AS action",
    )
    row_counts = rows_per_task(pair_up(events_df))
    assert sum(row_counts) == 2000 * 2000 and max(row_counts) < sum(row_counts) / 4


@pytest.mark.parametrize("in_view", [False, True])
def test_only_rows_with_large_duplicate_counts_are_repartitioned(
    adaptive_cluster, in_view
):
    def expand(counts_sql: str) -> DataFrame:
        return (
            adaptive_cluster.sql(expand_duplicates_sql(counts_sql, ["id"]))
            if in_view
            else expand_duplicates(adaptive_cluster.sql(counts_sql))
        )

    small_df = expand("SELECT id, 100 + id AS copies FROM range(0, 3, 1, 3)")
    assert (
        small_df.withColumn("task", F.spark_partition_id()).filter("id = task").count()
        == 303
    )
    row_counts = rows_per_task(
        expand("SELECT id, 10000001 + id AS copies FROM range(1)")
    )
    assert sum(row_counts) == 10_000_001 and max(row_counts) < 0.4 * sum(row_counts)
