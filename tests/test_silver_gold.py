"""Test the Silver and Gold business rules on small, hand-computed cases."""

import datetime as dt

import pytest

from pulselake.operators.copies import expand_duplicates
from pulselake.plans import gold, gyms, workouts
from pulselake.plans.exposure import trace_exposure
from pulselake.plans.users import group_users_by_shared_band
from pulselake.queries.derived import DerivedTables
from tests.expected import assert_rows
from tests.feeds import (
    GYM_LOGINS,
    MESSAGES,
    REGISTRATIONS,
    timestamp_at,
    make_cdc_message,
    make_workout_message,
    make_bronze_df,
    message,
    make_bpm_message,
    registration,
    make_session_messages,
    visit,
)

MAC = "aa:bb:cc:11:22:33"
DAY = 86_400
STATS = ("min_bpm", "avg_bpm", "max_bpm", "num_recordings")


@pytest.fixture
def derive(spark):
    """Return a function that builds Silver and Gold DataFrames from rows. By default, user 1 has device 100 with address `MAC`."""

    def build_tables(
        messages=(), registrations=(registration(1, 100, MAC),), visits=()
    ) -> DerivedTables:
        source_tables = {
            "multiplex_messages": make_bronze_df(spark, MESSAGES, messages),
            "registered_users": make_bronze_df(spark, REGISTRATIONS, registrations),
            "gym_logins": make_bronze_df(spark, GYM_LOGINS, visits),
        }
        return DerivedTables(spark, source_tables)

    return build_tables


def test_users_are_deduplicated_by_latest_registration_then_max_device_id(derive):
    user_registrations = [
        registration(1, 300, seconds=0),
        registration(1, 100, seconds=9),
        registration(1, 200, "AB", seconds=9),
    ]
    tables = derive(
        registrations=[
            *user_registrations,
            (" 01", 900, None, "never"),
            ("x", 5, None, None),
            (None, 6, None, None),
        ]
    )
    assert_rows(tables.users, [(1, 200, "ab", timestamp_at(9)), (None, 6, None, None)])


def test_latest_cdc_event_determines_whether_profile_exists(derive):
    updated = [
        make_cdc_message(1, "update", 5, "Newtown"),
        make_cdc_message(1, "new", 0),
    ]
    deleted = [make_cdc_message(2, "new", 0), make_cdc_message(2, "delete", 5)]
    reinserted = [make_cdc_message(3, "delete", 0), make_cdc_message(3, "new", 5)]
    null_change_type = [make_cdc_message(4, "new", 0), make_cdc_message(4, None, 5)]
    tied = [
        make_cdc_message(5, "update", 5, "Later", offset=2),
        make_cdc_message(5, "update", 5, "Sooner", offset=1),
    ]
    tables = derive([*updated, *deleted, *reinserted, *null_change_type, *tied])
    assert_rows(
        tables.profiles.select("user_id", "city"),
        [(1, "Newtown"), (3, "Oldtown"), (5, "Later")],
    )


def test_malformed_workout_messages_are_rejected(derive):
    tables = derive(
        [
            make_workout_message(1, "pause", 0),
            message("workout", "link lost"),
            message("bpm", "other topic"),
        ]
    )
    assert_rows(tables.workouts.select("action"), [["pause"]])
    assert_rows(
        workouts.parse_events_with_rejects(tables.messages).select("rejected.value"),
        [[None], ["link lost"]],
    )


def test_every_start_joins_every_stop_unless_paired_strictly(derive):
    tables = derive(
        [
            make_workout_message(1, "start", 10),
            make_workout_message(1, "start", 10),
            *(make_workout_message(1, "stop", s) for s in (5, 20, 30)),
        ]
    )
    assert_rows(
        expand_duplicates(tables.counted_workouts).select("end_time"),
        [[timestamp_at(5)], [timestamp_at(20)], [timestamp_at(30)]] * 2,
    )
    assert_rows(
        tables.sessions.select("start_time", "end_time"),
        [(timestamp_at(10), timestamp_at(20))],
    )


def test_summary_aggregates_each_session_separately(derive):
    rates = {
        10: 120.0,
        20: 145.0,
        30: 155.0,
        60: 200.0,
        110: 100.0,
        120: 110.0,
        130: 0.0,
        140: None,
    }
    readings = [make_bpm_message(100, second, rate) for second, rate in rates.items()]
    tables = derive(
        [
            make_cdc_message(1, "new", 0),
            *make_session_messages(1, 0, 50),
            *make_session_messages(1, 100, 150, number=2),
            *readings,
        ]
    )
    expected = [
        (1, "18-34", 120.0, 140.0, 155.0, 3),
        (2, "18-34", 100.0, 105.0, 110.0, 2),
    ]
    assert_rows(tables.summary.select("session_id", "age_group", *STATS), expected)


def test_session_bounds_are_inclusive_with_subsecond_precision(derive):
    sessions = [
        *make_session_messages(1, 0, 50),
        *make_session_messages(1, 50, 99, number=2),
        *make_session_messages(1, 50.001, 99, number=3),
    ]
    tables = derive(
        [make_cdc_message(1, "new", 0), *sessions, make_bpm_message(100, 50, 90.0)]
    )
    assert_rows(tables.summary.select("session_id"), [[1], [2]])


def test_shared_device_readings_count_for_each_user_with_a_profile(derive):
    sessions = [
        event
        for user_id in (1, 2, 3)
        for event in make_session_messages(user_id, 0, 50)
    ]
    messages = [
        make_cdc_message(1, "new", 0),
        make_cdc_message(2, "new", 0),
        *sessions,
        make_bpm_message(100, 10, 90.0),
    ]
    tables = derive(messages, [registration(user_id, 100) for user_id in (1, 2, 3)])
    assert_rows(tables.summary.select("user_id"), [[1], [2]])


def test_duplicate_events_inflate_summary_but_not_deduplicated_summary(derive):
    tables = derive(
        [
            make_cdc_message(1, "new", 0),
            *make_session_messages(1, 0, 50),
            make_workout_message(1, "start", 0),
            *[make_bpm_message(100, 10, 90.0)] * 3,
        ]
    )
    assert_rows(tables.summary.select("num_recordings"), [[3 * 2 * 2]])
    assert_rows(tables.deduplicated_summary.select("num_recordings"), [[1]])


def test_hot_session_key_is_summarised_without_materialising_pairs(derive):
    count = 45_000
    events = [
        event
        for second in range(count)
        for event in make_session_messages(1, second, count + second)
    ]
    tables = derive(
        [
            make_cdc_message(1, "new", 0),
            *events,
            make_bpm_message(100, 0, 80.0),
            make_bpm_message(100, count, 160.0),
        ]
    )
    pair_counts = {80.0: count, 160.0: count**2}
    weighted_mean = sum(
        rate * num_pairs for rate, num_pairs in pair_counts.items()
    ) / sum(pair_counts.values())
    assert_rows(
        tables.summary.select(*STATS),
        [(80.0, weighted_mean, 160.0, sum(pair_counts.values()) * count**2)],
    )


def test_gym_summary_includes_sessions_starting_during_a_visit(derive):
    within_visit = make_session_messages(1, 1800, 3600)
    ends_after_visit = make_session_messages(1, 5400, 7230, 2)
    starts_after_visit = make_session_messages(1, 5401, 6000, 3)
    tables = derive(
        [*within_visit, *ends_after_visit, *starts_after_visit],
        visits=[visit(MAC.upper(), 0, 5400)],
    )
    day = dt.date(2023, 1, 10)
    assert_rows(
        expand_duplicates(tables.counted_gym_summary),
        [(day, 1, MAC, 1, 1, 90.0, 30.0), (day, 1, MAC, 1, 2, 90.0, 31.0)],
    )
    two_decimal_df = gold.gym_summary(
        tables.gym_logs, tables.users, tables.counted_workouts, digits=2
    )
    assert_rows(two_decimal_df.select("minutes_exercising"), [[30.0], [30.5]])


def test_exercise_is_clipped_to_the_visit_and_overlaps_count_once(derive):
    sessions = [
        *make_session_messages(1, -600, 600),
        *make_session_messages(1, 300, 900, 2),
        *make_session_messages(1, 3600, 4000, 3),
    ]
    tables = derive(sessions, visits=[visit(MAC, 0, 3600)])
    exercise_df = gyms.compute_exercise_per_visit(
        tables.visits, tables.users, tables.sessions
    )
    assert_rows(
        exercise_df.select("sessions", "minutes_in_gym", "minutes_exercising"),
        [(2, 60.0, 15.0)],
    )


def test_exposure_propagates_only_after_incubation_period(derive):
    contacts = {
        ("a", "too early"): DAY,
        ("a", "b"): 2 * DAY - 30,
        ("b", "c"): 5 * DAY,
        ("d", "e"): 9 * DAY,
    }
    visits = [
        visit(mac, start, start + 60)
        for macs, start in contacts.items()
        for mac in macs
    ]
    non_contact_visits = [
        visit("touching", 5 * DAY + 60, 5 * DAY + 90),
        visit("elsewhere", 5 * DAY, 6 * DAY, gym=2),
    ]
    exposed_df = trace_exposure(
        derive(visits=[visit("a", 0, 60), *visits, *non_contact_visits]).visits,
        dt.date(2023, 1, 2),
    )
    assert_rows(
        exposed_df,
        [
            ("a", timestamp_at(0), True),
            ("b", timestamp_at(2 * DAY), False),
            ("c", timestamp_at(5 * DAY), False),
        ],
    )


def test_users_are_linked_by_shared_device_or_valid_mac_address(derive):
    linked = [
        registration(3, 100),
        registration(2, 100),
        registration(2, 200, MAC),
        registration(1, 300, MAC.upper()),
    ]
    unlinked = [
        registration(4, None, "aa:b"),
        registration(5, None, "aa:b"),
        registration(None, 100),
    ]
    groups_df = group_users_by_shared_band(
        derive(registrations=[*linked, *unlinked]).typed_registrations
    )
    assert_rows(groups_df, [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)])
