"""Tests for edge cases in the signal definitions, using small handwritten datasets."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from keelwatch.config import DEFAULT_AS_OF as AS_OF
from keelwatch.functions.dates import days_before
from keelwatch.operators import history, scoring, signals
from keelwatch.operators.rosters import roster_pages
from keelwatch.operators.timeframes import filter_date_range
from keelwatch.sources.schemas import EVENTS, RAW_TABLES, TICKETS, USERS
from tests.support import assert_same_rows, make_dataframe


def date_days_ago(days: int) -> str:
    return str(days_before(AS_OF, days))


def raw_tables(spark, **table_rows) -> signals.RawTables:
    tables = zip(signals.RawTables._fields, RAW_TABLES)
    return signals.RawTables(
        *(
            make_dataframe(spark, spec, *table_rows.get(name, []))
            for name, spec in tables
        )
    )


@pytest.mark.parametrize("kind", ["string", "date", "timestamp_ntz", "timestamp"])
def test_trailing_windows_include_start_date_and_future_events(spark, kind):
    rows = [
        {"event_time": f"{date_days_ago(age)}T23:30:00"}
        for age in (-1, 0, 30, 31, 90, 91)
    ]
    events_df = make_dataframe(spark, EVENTS, *rows).withColumn(
        "event_time", F.col("event_time").cast(kind)
    )
    assert signals.feature_adoption(events_df, AS_OF).first().total_sessions_30d == 3
    assert signals.usage_daily(events_df, AS_OF).count() == 5
    assert (
        filter_date_range(
            events_df, "event_time", days_before(AS_OF, 31), AS_OF
        ).count()
        == 3
    )


def test_duplicate_users_are_counted_once(spark):
    logins = [("u1", 30), ("u1", 30), ("u1", 200), ("u2", 31)]
    rows = [
        {"account_id": "a", "user_id": key, "last_login_at": date_days_ago(age)}
        for key, age in logins
    ]
    assert signals.user_activity(
        make_dataframe(spark, USERS, *rows), AS_OF
    ).collect() == [("a", 2, 1, 30)]


def test_unrated_tickets_are_counted_but_excluded_from_avg_csat(spark):
    ticket = {
        "account_id": "a",
        "created_at": date_days_ago(1),
        "resolution_hours": 10,
        "status": "Closed",
    }
    rows = [ticket | {"csat_score": score} for score in (4.0, None, 5.0)]
    rows.append(
        ticket | {"csat_score": float("nan"), "status": "Open", "resolution_hours": 11}
    )
    summary_df = signals.support_summary(make_dataframe(spark, TICKETS, *rows), AS_OF)
    assert summary_df.collect() == [("a", 4, 0, 10.3, 4.5, 1)]


def test_missing_signals_get_defaults_and_duplicates_are_preserved(spark):
    raw = raw_tables(
        spark,
        accounts=[{"account_id": key} for key in ("lone", "twice", "twice", None)],
        subscriptions=[{"account_id": "twice", "mrr": mrr} for mrr in (1, 2)],
        tickets=[
            {"account_id": key, "created_at": date_days_ago(1)}
            for key in ("lone", None, "unlisted")
        ],
    )
    features_df = scoring.account_features(signals.derive_signals(raw, AS_OF))
    rows = features_df.select(
        "account_id", "mrr", "ticket_count_30d", "avg_csat_30d"
    ).collect()
    fan_out_rows = [("twice", mrr, 0, 3.0) for mrr in (1, 1, 2, 2)]
    assert sorted(rows) == [("lone", None, 1, 3.0), *fan_out_rows]
    assert features_df.select("login_recency_days").distinct().collect() == [(90,)]


def test_user_activity_is_derived_from_logins_not_events(spark):
    raw = raw_tables(
        spark,
        accounts=[{"account_id": "a"}],
        users=[{"account_id": "a", "user_id": "u", "last_login_at": date_days_ago(45)}],
        events=[{"account_id": "a", "user_id": "u", "event_time": date_days_ago(1)}],
    )
    health = scoring.account_health(signals.derive_signals(raw, AS_OF)).first()
    assert (health.total_sessions_30d, health.risk_reason) == (
        1,
        "No product activity in 30 days",
    )


def test_later_activity_does_not_change_historical_scores(spark):
    def build_history(*activity_dates: str):
        activity = [
            {"account_id": "a", "user_id": "u", "severity": "P1"}
            for _ in activity_dates
        ]
        raw = raw_tables(
            spark,
            accounts=[
                {"account_id": "a"},
                {"account_id": "new", "start_date": "2025-04-07"},
            ],
            users=[
                {
                    "account_id": "a",
                    "user_id": "u",
                    "last_login_at": max(activity_dates),
                }
            ],
            events=[
                row | {"event_time": day} for row, day in zip(activity, activity_dates)
            ],
            tickets=[
                row | {"created_at": day} for row, day in zip(activity, activity_dates)
            ],
        )
        return history.health_history(raw, [date(2025, 4, 6)])

    assert build_history("2025-04-06").select(
        "account_id", "usage_score"
    ).collect() == [("a", 40.1)]
    assert_same_rows(
        build_history("2025-04-06"), build_history("2025-04-06", "2025-04-07")
    )


def test_roster_pages_deduplicate_and_sort_users(spark):
    rows = [{"account_id": "a", "user_id": user_id} for user_id in "edcbaab"]
    pages_df = roster_pages(make_dataframe(spark, USERS, *rows), page_size=2).orderBy(
        "page"
    )
    assert [row.user_ids for row in pages_df.collect()] == [
        ["a", "b"],
        ["c", "d"],
        ["e"],
    ]
