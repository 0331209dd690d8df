"""Approximate company-wide metrics, computed in one scan that shuffles only mergeable sketches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.config import FINISHED_STATUSES, SIGNAL_WINDOW_DAYS, TREND_WINDOW_DAYS
from keelwatch.functions.dates import date_range, days_before
from keelwatch.operators.timeframes import filter_date_range
from keelwatch.runtime import single_row

# A sketch keeps 2**14 hashes: exact up to that cardinality, with a 0.8% standard error above it.
_SKETCH_LG_NOM_ENTRIES = 14

# Maps each active-user metric to the maximum age, in days, of the events it includes.
_ACTIVE_USER_LOOKBACK_DAYS = {
    "users_1d": 0,
    "users_7d": 6,
    "users_30d": SIGNAL_WINDOW_DAYS,
}

_PERCENTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
_PERCENTILE_ACCURACY = 2000


def _distinct_sketch(column: str) -> Column:
    """Build a theta sketch of `column`. Its estimate is independent of row order and partitioning.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.theta_sketch_agg(hashed, _SKETCH_LG_NOM_ENTRIES)


def approx_active_users(
    events: DataFrame, as_of: date, days: int = TREND_WINDOW_DAYS
) -> DataFrame:
    """Estimate company-wide daily, weekly and monthly active users for each of the last `days` days.

    Events are aggregated into one sketch per day; longer windows are unions of the daily sketches.
    """
    first_date = days_before(as_of, days - 1)
    max_lookback = max(_ACTIVE_USER_LOOKBACK_DAYS.values())
    daily_sketches = (
        filter_date_range(
            events, "event_time", days_before(first_date, max_lookback), as_of
        )
        .groupBy("day")
        .agg(F.count("*").alias("events"), _distinct_sketch("user_id").alias("users"))
    )

    def estimate_users(lookback: int) -> Column:
        sketches = F.when(F.col("age") <= lookback, F.col("users"))
        return F.theta_sketch_estimate(
            F.theta_union_agg(sketches, _SKETCH_LG_NOM_ENTRIES)
        )

    active_users = (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max_lookback)))
        )
        .withColumn("as_of_date", F.date_add("day", "age"))
        .filter(F.col("as_of_date").between(first_date, as_of))
        .groupBy("as_of_date")
        .agg(
            F.expr("sum(events) FILTER (WHERE age = 0) AS events"),
            *(
                estimate_users(lookback).alias(name)
                for name, lookback in _ACTIVE_USER_LOOKBACK_DAYS.items()
            ),
        )
    )
    date_spine = single_row(events.sparkSession).selectExpr(
        f"explode({date_range(first_date, as_of)}) AS as_of_date"
    )
    return date_spine.join(active_users, "as_of_date", "left").fillna(0)


def approx_feature_reach(events: DataFrame) -> DataFrame:
    """Estimate distinct accounts and users per feature and week. Weeks start on Monday."""
    return (
        filter_date_range(events.filter("feature_name IS NOT NULL"), "event_time")
        .groupBy("feature_name", F.trunc("day", "week").alias("week_start"))
        .agg(
            F.count("*").alias("events"),
            F.theta_sketch_estimate(_distinct_sketch("account_id")).alias("accounts"),
            F.theta_sketch_estimate(_distinct_sketch("user_id")).alias("users"),
        )
    )


def approx_resolution_percentiles(tickets: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 resolution hours of finished tickets, within 0.05% rank error."""
    percentiles = F.percentile_approx(
        "resolution_hours", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        tickets.filter(
            F.col("status").isin(*FINISHED_STATUSES) & (F.col("resolution_hours") >= 0)
        )
        .groupBy("severity", "category")
        .agg(
            F.count("*").alias("tickets"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(_PERCENTILES)
            ),
        )
    )
