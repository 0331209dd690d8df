"""Exact and approximate metrics for product usage and support load over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from keelwatch.config import DEFAULT_AS_OF
from keelwatch.operators import (
    cohorts,
    estimates,
    outreach,
    sessions,
    signals,
    support,
    usage,
)
from keelwatch.queries.signals import usage_daily
from keelwatch.sources.extracts import Extracts
from keelwatch.sources.schemas import ACCOUNTS, EVENTS, TICKETS, USERS


def usage_trend(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build a gap-filled 90-day usage time series with a moving average for each account."""
    accounts = Extracts(spark, folder).read(ACCOUNTS)
    return usage.usage_trend(accounts, usage_daily(spark, folder, as_of), as_of)


def dark_periods(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find inactive periods of at least seven days for previously active accounts."""
    return usage.inactive_periods(usage_daily(spark, folder, as_of), as_of)


def usage_drop_alerts(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find accounts whose usage in the last week fell below 50% of their baseline."""
    daily_usage = signals.usage_daily(
        Extracts(spark, folder).read(EVENTS), as_of, usage.DROP_LOOKBACK_DAYS
    )
    return usage.usage_drop_alerts(daily_usage, as_of)


def rolling_adoption_30d(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute rolling 30-day users, features and volume per account for the last 90 days."""
    return usage.rolling_adoption(Extracts(spark, folder).read(EVENTS), as_of)


def account_sessions(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Summarize each account's user sessions over the last 30 days."""
    return sessions.account_sessions(Extracts(spark, folder).read(EVENTS), as_of)


def feature_adoption_by_plan(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the share of each plan's accounts that use each feature."""
    extracts = Extracts(spark, folder)
    return usage.feature_adoption_by_plan(
        extracts.read(ACCOUNTS), extracts.read(EVENTS), as_of
    )


def usage_around_critical_tickets(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare account usage in the week before and the week after each critical incident."""
    tickets = Extracts(spark, folder).read(TICKETS)
    return usage.usage_around_critical_tickets(
        tickets, usage_daily(spark, folder, as_of), as_of
    )


def account_champions(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each account's most frequent user, for outreach, and their time since last use."""
    extracts = Extracts(spark, folder)
    return outreach.account_champions(
        extracts.read(USERS), extracts.read(EVENTS), as_of
    )


def next_features(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Recommend the most popular feature on each account's plan that the account is not using."""
    extracts = Extracts(spark, folder)
    return outreach.recommend_next_features(
        extracts.read(ACCOUNTS), extracts.read(EVENTS), as_of
    )


def approx_active_users(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate daily, weekly and monthly active users for each of the last 90 days."""
    return estimates.approx_active_users(Extracts(spark, folder).read(EVENTS), as_of)


def approx_feature_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct account and user counts by feature and week."""
    return estimates.approx_feature_reach(Extracts(spark, folder).read(EVENTS))


def approx_resolution_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate ticket resolution time percentiles by severity and category."""
    return estimates.approx_resolution_percentiles(
        Extracts(spark, folder).read(TICKETS)
    )


def ticket_backlog(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count each account's unresolved tickets of any age on each of the last 90 days."""
    return support.ticket_backlog(Extracts(spark, folder).read(TICKETS), as_of)


def user_retention_cohorts(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute weekly retention rates for each weekly cohort of new users."""
    extracts = Extracts(spark, folder)
    return cohorts.user_retention_cohorts(
        extracts.read(USERS), extracts.read(EVENTS), as_of
    )
