"""Sessionization: split each user's events on inactivity gaps longer than 30 minutes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.config import SIGNAL_WINDOW_DAYS
from keelwatch.functions.dates import days_before, time_bucket, try_parse_timestamp
from keelwatch.functions.sql import sql_literal, aliased_exprs
from keelwatch.operators.signals import each_event_once

SESSION_GAP_SECONDS = 1800
VISITOR_KEYS = ("account_id", "user_id")

_SESSION_GAP_INTERVAL = f"INTERVAL {SESSION_GAP_SECONDS} SECONDS"


def visitor_events(events: DataFrame) -> DataFrame:
    """Return events with an account id, a user id and a valid timestamp, parsed into `seen_at`."""
    parsed = events.selectExpr(
        "event_id", *VISITOR_KEYS, f"{try_parse_timestamp('event_time')} AS seen_at"
    )
    return parsed.filter(
        "account_id IS NOT NULL AND user_id IS NOT NULL AND seen_at IS NOT NULL"
    )


def activity_spans(events: DataFrame) -> DataFrame:
    """Pre-aggregate `visitor_events` to one span per visitor and 30-minute bucket.

    Events in the same bucket always belong to the same session. This limits skew: even a bot or
    a shared `anonymous` id produces at most 48 spans per day.
    """
    return (
        events.groupBy(
            *VISITOR_KEYS,
            *aliased_exprs(half_hour=time_bucket("seen_at", SESSION_GAP_SECONDS)),
        )
        .agg(
            *aliased_exprs(
                session_start="min(seen_at)",
                session_end="max(seen_at)",
                events="count(*)",
            )
        )
        .drop("half_hour")
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each visitor's spans into sessions. Spans may overlap or be existing sessions."""
    visitor_window = Window.partitionBy(*VISITOR_KEYS).orderBy("session_start")
    max_prior_end = F.max("session_end").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_pause",
            F.col("session_start") - max_prior_end > F.expr(_SESSION_GAP_INTERVAL),
        )
        .withColumn("session", F.count_if("after_pause").over(visitor_window))
        .groupBy(*VISITOR_KEYS, "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"),
        )
        .drop("session")
    )


def adjacent_session_dates(sessions: DataFrame) -> DataFrame:
    """List the dates (`reached_date`) other than `session_date` on which an event could extend a session."""
    dates_expr = f"sequence(date(session_start - {_SESSION_GAP_INTERVAL}), date(session_end + {_SESSION_GAP_INTERVAL}))"
    is_valid_date = (
        f"reached_date BETWEEN {sql_literal(date.min)} AND {sql_literal(date.max)}"
    )
    exploded = sessions.selectExpr(
        *VISITOR_KEYS, "session_date", f"explode({dates_expr}) AS reached_date"
    )
    return exploded.filter(f"reached_date != session_date AND {is_valid_date}")


def user_sessions(events: DataFrame) -> DataFrame:
    """Return one row per session with its visitor, start and end time, and event count."""
    return merge_spans(activity_spans(each_event_once(visitor_events(events))))


def account_sessions(
    events: DataFrame, as_of: date, days: int = SIGNAL_WINDOW_DAYS
) -> DataFrame:
    """Aggregate session counts and mean duration per account over the last `days` days."""
    recent_events = events.filter(
        F.col("event_time") >= days_before(as_of, days).isoformat()
    )
    metrics = aliased_exprs(
        sessions="count(*)",
        users="count(DISTINCT user_id)",
        events="sum(events)",
        avg_session_seconds="avg(bigint(session_end - session_start))",
    )
    return user_sessions(recent_events).groupBy("account_id").agg(*metrics)
