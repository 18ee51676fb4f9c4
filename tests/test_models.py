"""Test the models against brute-force features, simple baselines and held-out labels."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pulselake.models.detection import add_context_features
from pulselake.models.intensity import cluster_by_intensity
from pulselake.storage.schemas import WORKOUT_BPM
from tests.expected import assert_rows
from tests.feeds import timestamp_at, make_df


def area_under_roc(scores, labels) -> float:
    ranks = pd.Series(scores).rank()
    labels = np.array(labels)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def make_session_readings(
    user_id: int, session_id: int, rates: list[float]
) -> list[tuple]:
    """Build the readings for a synthetic session, one per minute."""
    start = session_id * 86_400
    interval = timestamp_at(start), timestamp_at(start + 60 * len(rates))
    return [
        (
            user_id,
            1,
            session_id,
            *interval,
            timestamp_at(start + 60 * minute + 30),
            rate,
        )
        for minute, rate in enumerate(rates)
    ]


@pytest.mark.parametrize(
    "rates", [[90.0] * 4, [90.0, 150.0, 150.0], [60.0, 61.0, *[200.0] * 9]]
)
def test_up_to_three_distinct_points_each_form_a_cluster(spark, rates):
    readings = [
        row
        for session_id, rate in enumerate(rates)
        for row in make_session_readings(1, session_id, [rate])
    ]
    clusters_df = (
        cluster_by_intensity(make_df(spark, WORKOUT_BPM.columns, readings))
        .select("cluster", "avg_bpm")
        .distinct()
    )
    assert_rows(clusters_df, enumerate(sorted(set(rates))))


def test_context_features_span_midnight(spark):
    schema = {"user_id": "bigint", "window_start": "timestamp", "avg_bpm": "double"}
    windows_df = make_df(
        spark,
        schema,
        [
            (1, timestamp_at(-600), 60.0),
            (1, timestamp_at(0), 90.0),
            (1, timestamp_at(300), 120.0),
        ],
    )
    features_df = add_context_features(windows_df, ["user_id"]).select(
        "avg_bpm", "windows_before", "bpm_before", "bpm_after"
    )
    assert_rows(
        features_df,
        [(60.0, 0, 60.0, 90.0), (90.0, 1, 60.0, 120.0), (120.0, 1, 90.0, 120.0)],
    )
