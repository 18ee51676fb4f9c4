"""Gym visit transformations and their relationship to workout sessions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions.nulls import all_not_null
from pulselake.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    seconds_between,
    time_bucket_index,
    time_from_seconds,
    utc_date,
    utc_midnight,
)
from pulselake.operators.copies import COPIES
from pulselake.operators.frames import (
    conform_to_schema,
    add_pushdown_barrier,
    union_by_name,
)
from pulselake.operators.intervals import flag_covered
from pulselake.operators.joins import lookup_join
from pulselake.operators.quantiles import median_from_ranks, rank_values
from pulselake.operators.ranking import get_top_n_per_key
from pulselake.operators.scans import RunningAggregate, FrameEnd, add_running_aggregates
from pulselake.plans.calendar import get_week_per_date
from pulselake.storage.schemas import DECLARED_GYM_LOGINS

VISIT_KEY = ("mac_address", "gym", "login", "logout")


def gym_logs(raw: DataFrame) -> DataFrame:
    """Parse check-in timestamps and add the duration. The MAC address is lowercased to match registrations."""
    typed = add_pushdown_barrier(
        conform_to_schema(raw, DECLARED_GYM_LOGINS, "gym logins")
    ).select(
        F.lower("mac_address").alias("mac_address"),
        "gym",
        time_from_seconds(F.col("login")).alias("login"),
        time_from_seconds(F.col("logout")).alias("logout"),
    )
    return typed.withColumn(
        "duration_minutes", seconds_between("login", "logout") / MINUTE
    )


def get_valid_visits(logs: DataFrame) -> DataFrame:
    """Return distinct check-ins with no null key columns and a logout after the login."""
    return (
        logs.filter(all_not_null(*VISIT_KEY) & (F.col("logout") > F.col("login")))
        .select(*VISIT_KEY)
        .distinct()
    )


def find_overlapping_visits(visits: DataFrame) -> DataFrame:
    """Return visits that started while the same band was still checked in at any gym."""
    with_prior_logout = add_running_aggregates(
        visits,
        ["mac_address"],
        ["login", "logout", "gym"],
        time_bucket_index("login", HOUR),
        open_until=RunningAggregate(F.max, "logout", FrameEnd.PREVIOUS),
    )
    overlap = seconds_between("login", F.least("open_until", "logout"))
    return with_prior_logout.filter(F.col("login") < F.col("open_until")).withColumn(
        "overlap_seconds", overlap
    )


def _explode_endpoints(start_col: str, end_col: str) -> Column:
    """Explode an interval into two rows with timestamp `at` and a `step` of 1 (start) or -1 (end)."""
    return F.inline(
        F.array(
            F.struct(F.col(start_col).alias("at"), F.lit(1).alias("step")),
            F.struct(F.col(end_col).alias("at"), F.lit(-1).alias("step")),
        )
    )


def compute_exercise_per_visit(
    visits: DataFrame, users: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Compute the session count and exercise minutes for each visit.

    Sessions are clipped to the visit, and overlapping time counts once. To avoid joining visits to
    sessions, running totals of sessions started, sessions ended and exercise time are computed per
    band. A visit's metrics are the difference between the totals at logout and at login.
    """
    valid_sessions = sessions.filter(F.col("end_time") > F.col("start_time"))
    intervals = (
        lookup_join(
            valid_sessions, users.select("user_id", "mac_address").dropna(), ["user_id"]
        )
        .groupBy("mac_address", "start_time", "end_time")
        .agg(F.count("*").alias(COPIES))
    )
    intervals = add_running_aggregates(
        intervals,
        ["mac_address"],
        ["start_time"],
        time_bucket_index("start_time", HOUR),
        reached=RunningAggregate(F.max, "end_time", FrameEnd.PREVIOUS),
    )
    added_micros = F.greatest(
        micros_between(F.greatest("start_time", "reached"), "end_time"), F.lit(0)
    )
    timeline = union_by_name(
        intervals.select(
            "mac_address",
            _explode_endpoints("start_time", "end_time"),
            COPIES,
            "end_time",
            added_micros.alias("adds"),
        ),
        visits.select(*VISIT_KEY, _explode_endpoints("login", "logout")),
    )

    is_start = F.col("step") == 1
    is_visit = F.col("login").isNotNull()
    # Order ties as session ends, visit endpoints, then session starts, so adjacent intervals do not overlap.
    tie_breaker = F.when(is_visit, 0).otherwise(F.col("step"))
    running_totals = add_running_aggregates(
        timeline,
        ["mac_address"],
        ["at", tie_breaker],
        time_bucket_index("at", HOUR),
        begun=RunningAggregate(F.sum, F.when(is_start, F.col(COPIES))),
        ended=RunningAggregate(F.sum, F.when(~is_start, F.col(COPIES))),
        booked=RunningAggregate(F.sum, F.when(is_start, F.col("adds"))),
        booked_until=RunningAggregate(F.max, F.when(is_start, F.col("end_time"))),
    ).fillna(0, ["begun", "ended", "booked"])
    exercise_micros = F.col("booked") - F.greatest(
        micros_between("at", "booked_until"), F.lit(0)
    )
    return (
        running_totals.filter(is_visit)
        .groupBy(*VISIT_KEY)
        .agg(
            F.sum(F.when(is_start, -F.col("ended")).otherwise(F.col("begun"))).alias(
                "sessions"
            ),
            (seconds_between("login", "logout") / MINUTE).alias("minutes_in_gym"),
            (
                F.sum(-F.col("step") * exercise_micros) / MICROS_PER_SECOND / MINUTE
            ).alias("minutes_exercising"),
        )
    )


def sessions_outside_gym(
    sessions: DataFrame, users: DataFrame, logs: DataFrame
) -> DataFrame:
    """Return sessions that started while the user was not checked in, with a `reason` column."""
    visitors = logs.select("mac_address", F.lit(True).alias("has_visited")).distinct()
    user_bands = lookup_join(
        users.select("user_id", "mac_address"), visitors, ["mac_address"], "left"
    )
    flagged = flag_covered(
        lookup_join(sessions, user_bands, ["user_id"], "left"),
        logs,
        ["mac_address"],
        "in_gym",
        time="start_time",
        start="login",
        end="logout",
    )
    reason = (
        F.when(F.col("mac_address").isNull(), "no_band")
        .when(F.col("has_visited").isNull(), "never_visited")
        .otherwise("between_visits")
    )
    return flagged.filter(~F.col("in_gym")).select(
        *sessions.columns, reason.alias("reason")
    )


def compute_weekly_usage(visits: DataFrame, dates: DataFrame) -> DataFrame:
    """Compute visit count, distinct bands, and total and median visit duration per gym and calendar week."""
    keys = ["gym", "week_part"]
    dated = visits.withColumns(
        {"date": utc_date("login"), "seconds": seconds_between("login", "logout")}
    )
    durations = add_pushdown_barrier(
        lookup_join(dated, get_week_per_date(dates), ["date"], "left").select(
            *keys, "mac_address", "seconds"
        )
    )
    counts = durations.groupBy(*keys).agg(
        F.count("*").alias("visits"),
        F.count_distinct("mac_address").alias("visitors"),
        (F.sum("seconds") / MINUTE).alias("total_minutes"),
    )
    ranked = rank_values(durations, keys, "seconds", block_width=HOUR)
    medians = ranked.groupBy(*keys).agg(
        (median_from_ranks("seconds") / MINUTE).alias("median_minutes")
    )
    return lookup_join(counts, medians, keys, nulls_match=True)


def compute_peak_occupancy(visits: DataFrame) -> DataFrame:
    """Compute active visits, peak occupancy and the time the peak was first reached, per gym and day.

    Arrivals and departures are aggregated to a net change per second, which limits each gym to 86,400
    rows a day regardless of traffic. A running sum within each day gives occupancy relative to the
    start of that day. A second running sum, over one row per day, carries occupancy across days.
    """
    per_second = (
        visits.select("gym", _explode_endpoints("login", "logout"))
        .groupBy("gym", utc_date("at").alias("date"), "at")
        .agg(
            F.sum("step").alias("change"),
            F.count_if(F.col("step") == 1).alias("arrivals"),
        )
    )
    at_midnight = F.col("at") == utc_midnight("date")
    daily = (
        per_second.withColumn(
            "rise",
            F.sum("change").over(Window.partitionBy("gym", "date").orderBy("at")),
        )
        .groupBy("gym", "date")
        .agg(
            F.sum("change").alias("change"),
            F.sum(F.when(at_midnight, F.col("change")).otherwise(0)).alias(
                "midnight_rise"
            ),
            F.sum(F.when(at_midnight, 0).otherwise(F.col("arrivals"))).alias(
                "later_arrivals"
            ),
            F.max("rise").alias("top_rise"),
            F.min_by("at", F.struct(-F.col("rise"), "at")).alias("top_time"),
        )
    )
    gym_window = Window.partitionBy("gym").orderBy("date")
    daily = daily.withColumns(
        {
            "closing": F.sum("change").over(gym_window),
            "next": F.lead("date").over(gym_window),
        }
    )

    # Forward-fill visits still open at the end of a day until the next day with an arrival or departure.
    fill_end_date = F.when(F.col("closing") > 0, F.date_sub("next", 1)).otherwise(
        F.col("date")
    )
    filled = daily.withColumn("day", F.explode(F.sequence("date", fill_end_date)))
    has_events = F.col("day") == F.col("date")
    opening_occupancy = F.col("closing") - F.col("change")
    visit_count = opening_occupancy + F.col("midnight_rise") + F.col("later_arrivals")
    peak = opening_occupancy + F.greatest("midnight_rise", "top_rise")
    peaks_after_midnight = has_events & (F.col("top_rise") > F.col("midnight_rise"))
    return filled.select(
        "gym",
        F.col("day").alias("date"),
        F.when(has_events, visit_count).otherwise(F.col("closing")).alias("visits"),
        F.when(has_events, peak).otherwise(F.col("closing")).alias("peak_visits"),
        F.when(peaks_after_midnight, F.col("top_time"))
        .otherwise(utc_midnight("day"))
        .alias("peak_time"),
    ).filter(F.col("visits") > 0)


def get_top_exercisers(gym_summary: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` bands by exercise minutes per gym and month, ignoring duplicate summary rows."""
    monthly = (
        gym_summary.filter(F.col("gym").isNotNull() & (F.col("minutes_exercising") > 0))
        .drop(COPIES)
        .distinct()
        .groupBy("gym", F.trunc("date", "month").alias("month"), "mac_address")
        .agg(
            F.sum("minutes_exercising").alias("total_minutes"),
            # Count distinct days with a day-of-month bitmask to avoid another shuffle.
            F.expr("bigint(bit_count(bit_or(shiftleft(1L, dayofmonth(date)))))").alias(
                "active_days"
            ),
        )
    )
    ranked = get_top_n_per_key(
        monthly,
        ["gym", "month"],
        [F.desc("total_minutes"), "mac_address"],
        top_n,
        "place",
    )
    return ranked.select(
        "gym", "month", "place", "mac_address", "total_minutes", "active_days"
    )
