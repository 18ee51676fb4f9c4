"""Test the reports on small, hand-computed cases. Times are offsets from Tuesday 2023-01-10, 00:00 UTC."""

import datetime as dt
import json

import pytest

from pulselake.queries.index import discover_queries
from pulselake.storage.schemas import CALENDAR_FIELDS
from tests.expected import assert_rows
from tests.feeds import (
    GYM_LOGINS,
    MESSAGES,
    ORIGIN,
    REGISTRATIONS,
    timestamp_at,
    make_cdc_message,
    make_workout_message,
    make_df,
    message,
    make_bpm_message,
    registration,
    make_session_messages,
    visit,
)

MAC = "aa:bb:cc:11:22:33"
OTHER_MAC = "dd:ee:ff:11:22:33"
DAY, WEEK = 86_400, 7 * 86_400


def date_at(day_offset: int) -> dt.date:
    return timestamp_at(day_offset * DAY).date()


def with_lineage(load_day: int, row: tuple) -> tuple:
    return *row, timestamp_at(load_day * DAY), f"night-{load_day}"


def forwarded(original: tuple) -> tuple:
    return message(
        "relay",
        json.dumps(
            {
                "topic": original[2],
                "value": original[1],
                "timestamp": ORIGIN * 1000 + 1500,
            }
        ),
    )


@pytest.fixture
def report(spark):
    """Return a function that runs a query on the given rows. By default, rows load on day 1 and user 1 has device 100."""

    def make_table(schema, rows):
        return make_df(
            spark,
            schema,
            [row if len(row) == len(schema) else with_lineage(1, row) for row in rows],
        )

    def run_report(
        name,
        messages=(),
        registrations=(registration(1, 100, MAC),),
        visits=(),
        relayed=(),
        backlog=(),
        days=(),
    ):
        tables = {
            "multiplex_messages": make_table(MESSAGES, messages),
            "registered_users": make_table(REGISTRATIONS, registrations),
            "gym_logins": make_table(GYM_LOGINS, visits),
            "relay_messages": make_table(MESSAGES, relayed),
            "relay_backlog": make_table(MESSAGES, backlog),
            "date_lookup_raw": make_table(CALENDAR_FIELDS, days),
        }
        return discover_queries()[name](spark, tables)

    return run_report


def test_stopped_or_paused_feed_is_flagged_missing_each_day(report):
    messages = [
        with_lineage(load_day, make_bpm_message(1, 0, 60.0)) for load_day in (0, 1, 9)
    ]
    visits = [
        with_lineage(load_day, visit(MAC, 0, 1))
        for load_day, num_rows in enumerate([4, 4, 1, 9])
        for _ in range(num_rows)
    ]
    statuses = {
        "bpm": ["no_baseline", "usual", *["missing"] * 7, "no_baseline"],
        "gym_logins": ["no_baseline", "usual", "low", "high", *["missing"] * 6],
    }
    result_df = report("load_volume_check", messages, [], visits).select(
        "feed", "load_date", "status"
    )
    assert_rows(
        result_df,
        [
            (feed, date_at(day), status)
            for feed in statuses
            for day, status in enumerate(statuses[feed])
        ],
    )


def test_footprint_includes_relayed_messages_null_rates_and_previous_devices(report):
    registrations = [
        registration(1, 100, MAC),
        registration(1, 101, seconds=9),
        registration(2, 100),
    ]
    direct = [
        make_bpm_message(100, 0, 60.0),
        make_bpm_message(101, 1, None),
        make_bpm_message(999, 0, 60.0),
        make_cdc_message(2, "delete", 0),
    ]
    relayed = [forwarded(make_bpm_message(101, 2, 0.0))]
    backlog = [forwarded(direct[0]), forwarded(make_workout_message(1, "start", 0))]
    result_df = report(
        "user_data_footprint",
        direct,
        registrations,
        [visit(MAC.upper(), 0, 9)],
        relayed,
        backlog,
    )
    assert_rows(result_df, [(1, 2, 0, 1, 4, 1, False), (2, 1, 1, 0, 2, 0, True)])


def test_only_redeliveries_count_as_duplicates(report):
    first = make_bpm_message(1, 0, 60.0)
    second = make_bpm_message(1, 1, 60.0)
    messages = [
        with_lineage(1, first),
        with_lineage(2, first),
        with_lineage(2, second),
        with_lineage(2, second),
    ]
    assert_rows(
        report("redelivered_files", messages),
        [("night-1", 1, 0, 0.0), ("night-2", 3, 2, 2 / 3)],
    )


def test_relayed_message_is_inserted_once_unless_received_directly(report):
    direct = make_bpm_message(100, 0, 60.0)
    relay_only = make_bpm_message(100, 1, 61.0)
    relayed = [forwarded(direct), with_lineage(3, forwarded(relay_only))]
    backlog = [with_lineage(2, forwarded(relay_only))] * 2
    result_df = report(
        "relayed_messages_merge", [direct] * 2, relayed=relayed, backlog=backlog
    )
    expected = [(direct[1], ORIGIN, "night-1", False)] * 2 + [
        (relay_only[1], ORIGIN + 1, "night-2", True)
    ]
    assert_rows(
        result_df.select("value", "timestamp", "source_file", "relayed"), expected
    )


def test_time_in_zone_runs_to_next_reading_capped_at_five_minutes(report):
    # At age 32 the maximum heart rate is 188, so zone 1 starts at 94 and zone 5 at 169.2.
    readings = [
        make_bpm_message(100, 0, 93.9),
        make_bpm_message(100, 10, 50.0),
        make_bpm_message(100, 10, 94.0),
        make_bpm_message(100, 900, 170.0),
    ]
    result_df = report(
        "session_heart_rate_zones",
        [make_cdc_message(1, "new", 0), *make_session_messages(1, 0, 930.5), *readings],
    )
    assert_rows(
        result_df.select("zone", "readings", "seconds"),
        [(0, 1, 10.0), (1, 1, 300.0), (5, 1, 30.5)],
    )


def test_inactive_weeks_count_as_zero_in_baseline_training_load(report):
    first_week = [*make_session_messages(1, 0, 120), make_bpm_message(100, 0, 120.0)]
    third_week = [
        *make_session_messages(1, 2 * WEEK, 2 * WEEK + 60, 2),
        make_bpm_message(100, 2 * WEEK, 180.0),
    ]
    result_df = report(
        "weekly_training_load",
        [make_cdc_message(1, "new", 0), *first_week, *third_week],
    )
    assert_rows(
        result_df,
        [(1, date_at(-1), 2.0, 4.0, None, None), (1, date_at(13), 1.0, 5.0, 2.0, 2.5)],
    )


def test_recovery_is_measured_from_one_minute_after_session_end(report):
    readings = [
        (590, 150.0),
        (659, 140.0),
        (660, 110.0),
        (660, 120.0),
        (700, 90.0),
        (4699, 150.0),
        (5100, 90.0),
    ]
    messages = [
        *make_session_messages(1, 0, 600),
        *make_session_messages(1, 4000, 5000, 2),
        *(make_bpm_message(100, *reading) for reading in readings),
    ]
    assert_rows(
        report("heart_rate_recovery", messages),
        [(1, 1, 1, timestamp_at(0), 150.0, 120.0, 30.0, 70)],
    )


def test_resting_heart_rate_excludes_only_own_workouts_and_cool_downs(report):
    readings = [
        (0, 60.0),
        (0, 60.0),
        (1, 70.0),
        (1700, 150.0),
        (DAY, 55.0),
        (9 * DAY, 50.0),
    ]
    messages = [
        *make_session_messages(1, 1000, 1100),
        *make_session_messages(1, 1050, 1100, 2),
        *(make_bpm_message(100, *reading) for reading in readings),
    ]
    result_df = report(
        "daily_resting_heart_rate",
        messages,
        [registration(1, 100), registration(2, 100)],
    )
    expected_user_1 = [
        (1, date_at(0), 2, 65.0, None),
        (1, date_at(1), 1, 55.0, 65.0),
        (1, date_at(9), 1, 50.0, None),
    ]
    assert_rows(
        result_df,
        [
            *expected_user_1,
            (2, date_at(0), 3, 70.0, None),
            (2, date_at(1), 1, 55.0, 70.0),
            (2, date_at(9), 1, 50.0, None),
        ],
    )


def test_funnel_assigns_one_outcome_per_heart_rate_message(report):
    registrations = [registration(1, 100), registration(2, 100)]
    readings = [
        (100, 5, 0.0),
        (None, 5, 60.0),
        (999, 5, 60.0),
        (100, 21, 60.0),
        (100, 20, 60.0),
        *[(100, 10, 60.0)] * 2,
    ]
    messages = [
        make_cdc_message(1, "new", 0),
        *make_session_messages(1, 0, 10),
        *make_session_messages(2, 0, 20),
        *(make_bpm_message(*reading) for reading in readings),
    ]
    outcome_counts = {
        "no_rate": 1,
        "incomplete": 1,
        "unknown_device": 1,
        "outside_session": 1,
        "no_profile": 1,
        "in_gold": 2,
    }
    assert_rows(
        report("bpm_reading_funnel", messages, registrations),
        [(date_at(1), *item) for item in outcome_counts.items()],
    )


def test_adjacent_visits_do_not_overlap_and_overnight_visit_counts_on_both_days(report):
    visits = [
        visit("a", 0, 100),
        visit("b", 100, 300),
        visit("c", 200, DAY + 5),
        visit("c", 200, DAY + 5),
    ]
    expected = [
        (1, date_at(0), 3, 2, timestamp_at(200)),
        (1, date_at(1), 1, 1, timestamp_at(DAY)),
    ]
    assert_rows(report("gym_peak_occupancy", visits=visits), expected)


def test_overlap_is_measured_against_latest_end_of_earlier_visits(report):
    visits = [
        visit("a", 0, 500),
        visit("A", 100, 200, gym=2),
        visit("a", 400, 900),
        visit("a", 900, 950),
    ]
    expected = [
        ("a", 2, timestamp_at(100), timestamp_at(200), timestamp_at(500), 100),
        ("a", 1, timestamp_at(400), timestamp_at(900), timestamp_at(500), 100),
    ]
    assert_rows(report("overlapping_gym_visits", visits=visits), expected)


def test_weekly_usage_uses_min_week_label_for_duplicate_dates(report):
    days = [("2023-01-10", *[None] * 6, label) for label in ("2023-2", "2023-3", None)]
    visits = [visit("a", 0, 60), visit("A", 100, 340), visit("b", DAY, DAY + 30)]
    expected = [(1, "2023-2", 2, 1, 5.0, 2.5), (1, None, 1, 1, 0.5, 0.5)]
    assert_rows(report("gym_weekly_usage", visits=visits, days=days), expected)


def test_leaderboard_returns_top_ten_and_breaks_ties_by_mac_address(report):
    user_ids = range(10, 22)
    sessions = [
        event
        for user_id in user_ids
        for event in make_session_messages(user_id, 0, 120 if user_id == 21 else 60)
    ]
    registrations = [
        registration(user_id, user_id, f"m{user_id}") for user_id in user_ids
    ]
    visits = [visit(f"m{user_id}", 0, 9) for user_id in user_ids]
    expected = [
        (1, "m21", 2.0),
        *((rank, f"m{rank + 8}", 1.0) for rank in range(2, 11)),
    ]
    result_df = report("top_exercisers_per_gym", sessions, registrations, visits)
    assert_rows(result_df, [(1, dt.date(2023, 1, 1), *row, 1) for row in expected])


def test_sessions_outside_gym_include_reason(report):
    sessions = [
        *make_session_messages(1, 100, 200),
        *make_session_messages(1, 101, 200, 2),
        *make_session_messages(2, 0, 9),
        *make_session_messages(3, 0, 9),
    ]
    registrations = [registration(1, 100, MAC), registration(2, 200, OTHER_MAC)]
    result_df = report(
        "sessions_outside_gym", sessions, registrations, [visit(MAC.upper(), 0, 100)]
    )
    expected = [(1, 2, "between_visits"), (2, 1, "never_visited"), (3, 1, "no_band")]
    assert_rows(result_df.select("user_id", "session_id", "reason"), expected)


def test_longest_streak_breaks_ties_by_earliest_start(report):
    sessions = [
        event
        for session_id, day in enumerate([0, 2, 2, 3, 7, 8])
        for event in make_session_messages(1, day * DAY, day * DAY + 9, session_id)
    ]
    assert_rows(
        report("workout_streaks", sessions), [(1, 5, 3, 2, date_at(2), date_at(8))]
    )


def test_cohort_is_assigned_by_first_registration(report):
    registrations = [
        registration(1, 100),
        registration(1, 101, seconds=WEEK),
        registration(2, 200),
    ]
    sessions = [
        *make_session_messages(1, -WEEK, 9 - WEEK),
        *make_session_messages(1, 6 * DAY, 6 * DAY + 9, 2),
        *make_session_messages(1, WEEK, WEEK + 9, 3),
    ]
    assert_rows(
        report("registration_cohort_retention", sessions, registrations),
        [(date_at(-1), 1, 2, 1, 0.5)],
    )


def test_offset_gaps_and_redeliveries(report):
    messages = [message("bpm", "", offset) for offset in (3, 4, 4, 6, 10)] + [
        message(None, "", 5)
    ]
    assert_rows(
        report("offset_gap_audit", messages), [("bpm", 0, 5, 3, 10, 1, 2, 4, 3)]
    )


def test_event_is_late_when_delay_exceeds_one_hour(report):
    messages = [make_bpm_message(1, seconds, 60.0) for seconds in (5, 0, -3600, -3601)]
    assert_rows(
        report("late_arrival_report", messages),
        [("bpm", "2023-2", 4, 1, 1, 3601, 3601)],
    )


def test_unpaired_sessions_report_first_matching_problem(report):
    messages = [
        make_workout_message(1, "stop", 0),
        make_workout_message(2, "start", 0),
        *make_session_messages(3, 9, 0) * 2,
        *make_session_messages(4, 9, 0),
        *make_session_messages(5, 9, 9),
    ]
    expected = [
        (1, 0, 1, "no_start"),
        (2, 1, 0, "no_stop"),
        (3, 2, 2, "repeated"),
        (4, 1, 1, "reversed"),
    ]
    assert_rows(
        report("unpaired_workout_sessions", messages).drop("workout_id", "session_id"),
        expected,
    )


def test_quarantined_messages_report_first_matching_reason(report):
    invalid_messages = {
        "unknown_topic": message("BPM", "{}"),
        "unreadable": message("bpm", '{"other":1}'),
        "missing_id": make_bpm_message(None, -2 * ORIGIN, 0.0),
        "missing_time": make_bpm_message(1, -2 * ORIGIN, 0.0),
        "bad_value": make_workout_message(1, "START", 0),
    }
    result_df = report(
        "message_quarantine",
        [*invalid_messages.values(), make_bpm_message(1, 0, 999.0)],
    ).select("reason", "value")
    assert_rows(
        result_df, [(reason, row[1]) for reason, row in invalid_messages.items()]
    )


def test_device_vendor_is_derived_from_min_mac_address(report):
    registrations = [registration(1, 100, OTHER_MAC), registration(2, 100, MAC.upper())]
    messages = [
        *(make_bpm_message(100, 0, rate) for rate in (None, 0.0, 39.9, 40.0)),
        make_bpm_message(999, 0, 60.0),
    ]
    expected = [("aa:bb:cc", 1, 4, 2, 1, 0.75), (None, 1, 1, 0, 0, 0.0)]
    assert_rows(report("device_vendor_quality", messages, registrations), expected)


def test_reading_is_attributed_to_device_owner_as_of_reading_time(report):
    registrations = [
        registration(1, 100, seconds=10),
        registration(2, 100, seconds=20),
        registration(3, 100, seconds=20),
    ]
    messages = [
        make_bpm_message(100, *reading)
        for reading in [(9, 50.0), (10, 60.0), (19, 70.0), (20, 80.0)]
    ]
    expected = [
        (None, 1, timestamp_at(9), timestamp_at(9), 50.0),
        (1, 2, timestamp_at(10), timestamp_at(19), 65.0),
        (3, 1, timestamp_at(20), timestamp_at(20), 80.0),
    ]
    assert_rows(
        report("bpm_device_owner", messages, registrations).drop("device_id"), expected
    )


def test_cdc_delete_closes_current_version_without_opening_a_new_one(report):
    changes = [
        make_cdc_message(1, "new", 0),
        make_cdc_message(1, "delete", 10),
        make_cdc_message(1, "new", 20, "Newtown"),
    ]
    history_df = report("user_profile_history", changes).select(
        "valid_from", "valid_to", "is_current", "city"
    )
    assert_rows(
        history_df,
        [
            (timestamp_at(0), timestamp_at(10), False, "Oldtown"),
            (timestamp_at(20), None, True, "Newtown"),
        ],
    )
    sessions = [
        event
        for start in (9, 10, 20)
        for event in make_session_messages(1, start, 99, start)
    ]
    as_of_df = report("session_demographics_as_of", changes + sessions).select(
        "session_id", "age", "city"
    )
    assert_rows(as_of_df, [(9, 32, "Oldtown"), (10, None, None), (20, 32, "Newtown")])


def test_latest_workout_event_includes_ties(report):
    messages = [
        make_workout_message(1, "start", 5),
        make_workout_message(1, "stop", 5.5),
        make_workout_message(1, "stop", 5.5),
        make_workout_message(1, "start", 5.5, session=2),
    ]
    result_df = report("latest_workout_event", messages).select("action", "session_id")
    assert_rows(result_df, [("stop", 1), ("stop", 1), ("start", 2)])


def test_summary_reports_with_two_same_state_users_and_one_without_profile(report):
    registrations = [registration(user_id, 100 + user_id) for user_id in (1, 2, 3)]
    messages = [
        make_cdc_message(1, "new", 0),
        make_cdc_message(2, "new", 0, "Newtown"),
        make_cdc_message(4, "new", 0),
        make_bpm_message(101, 2, 130.0),
    ]
    messages += [
        event
        for user_id in (1, 2, 3)
        for event in (
            *make_session_messages(user_id, 0, 9),
            make_bpm_message(100 + user_id, 1, 100.0),
        )
    ]
    risk_df = report("reidentification_risk", messages, registrations).drop(
        "age_group", "gender", "state"
    )
    assert_rows(risk_df, [("Oldtown", 1, 1, True, 2), ("Newtown", 1, 1, True, 2)])
    cube_df = report("demographic_bpm_cube", messages, registrations).drop(
        "age_group", "gender", "state"
    )
    assert_rows(cube_df, [(level, 2, 2, 3, 110.0, 130.0) for level in range(8)])
    expected_join_counts = [
        ("completed_workouts", 4, 3, 4, 0, 0),
        ("user_bins", 4, 3, 3, 1, 1),
    ]
    assert_rows(
        report("join_match_report", messages, registrations), expected_join_counts
    )
