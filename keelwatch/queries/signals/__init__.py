"""Cleaned records and per-account signals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from keelwatch.config import DEFAULT_AS_OF, SIGNAL_WINDOW_DAYS
from keelwatch.operators import rosters, signals, timeframes
from keelwatch.sources.extracts import Extracts
from keelwatch.sources.schemas import ACCOUNTS, EVENTS, SUBSCRIPTIONS, TICKETS, USERS


def clean_accounts(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the account master with parsed dates, days to renewal and tenure."""
    return signals.clean_accounts(Extracts(spark, folder).read(ACCOUNTS), as_of)


def clean_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Return contract and payment status by account."""
    return signals.clean_subscriptions(Extracts(spark, folder).read(SUBSCRIPTIONS))


def user_activity(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each account's total users, recently active users and latest login."""
    return signals.user_activity(Extracts(spark, folder).read(USERS), as_of)


def feature_adoption(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each account's usage breadth, volume and depth over the last 30 days."""
    return signals.feature_adoption(Extracts(spark, folder).read(EVENTS), as_of)


def support_summary(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Summarize each account's support load and satisfaction over the last 30 days."""
    return signals.support_summary(Extracts(spark, folder).read(TICKETS), as_of)


def recent_tickets(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the tickets used in the 30-day support metrics, with their creation date."""
    tickets = Extracts(spark, folder).read(TICKETS)
    return timeframes.filter_trailing_window(
        tickets, "created_at", as_of, SIGNAL_WINDOW_DAYS, "created_on"
    )


def usage_daily(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate product usage by account and day over the last 90 days."""
    return signals.usage_daily(Extracts(spark, folder).read(EVENTS), as_of)


def account_engagement(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Join login activity with feature adoption for accounts that have both."""
    return signals.account_engagement(
        clean_accounts(spark, folder, as_of),
        user_activity(spark, folder, as_of),
        feature_adoption(spark, folder, as_of),
    )


def top_active_accounts(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the top 10 accounts by active user count."""
    return signals.top_active_accounts(account_engagement(spark, folder, as_of))


def account_calendar(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build a date spine with one row per account for each of the last 90 days."""
    accounts = signals.distinct_account_ids(Extracts(spark, folder).read(ACCOUNTS))
    return timeframes.account_calendar(accounts, as_of)


def account_rosters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account with the full list of its users."""
    extracts = Extracts(spark, folder)
    return rosters.account_rosters(extracts.read(ACCOUNTS), extracts.read(USERS))


def roster_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Paginate each account's users, 100 per page, to support accounts of any size."""
    return rosters.roster_pages(Extracts(spark, folder).read(USERS))
