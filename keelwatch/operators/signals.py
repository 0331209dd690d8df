"""Cleaned account and billing records, and per-account signals from users, events and tickets.

Every fact table is aggregated to one row per account before any join. All aggregates use partial
aggregation, and distinct counts are shuffled by account *and* counted value, so large accounts do
not cause task skew. Duplicate rows are not removed; `keelwatch.operators.quality` reports their
impact.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from keelwatch.config import OPEN_STATUSES, SIGNAL_WINDOW_DAYS, TREND_WINDOW_DAYS
from keelwatch.functions.dates import try_parse_date
from keelwatch.functions.numbers import round_half_away
from keelwatch.functions.rules import IS_CRITICAL_TICKET, CSAT_SCORE_EXPR
from keelwatch.functions.sql import sql_list, sql_literal, aliased_exprs
from keelwatch.operators.joins import skew_safe_join
from keelwatch.operators.ranking import asc_nulls_last, first_per_key, top_k_rows
from keelwatch.operators.timeframes import filter_trailing_window

ACCOUNT_DAY_KEYS = ("account_id", "event_date")
ACCOUNT_PROFILE_COLUMNS = (
    "account_id",
    "account_name",
    "segment",
    "region",
    "industry",
    "arr",
    "plan_tier",
    "csm_name",
)


class RawTables(NamedTuple):
    """The five source tables that a health score is built from."""

    accounts: DataFrame
    users: DataFrame
    events: DataFrame
    subscriptions: DataFrame
    tickets: DataFrame


class Signals(NamedTuple):
    """The cleaned and aggregated tables used as scoring inputs."""

    accounts: DataFrame
    activity: DataFrame
    adoption: DataFrame
    subscriptions: DataFrame
    support: DataFrame


def derive_signals(raw: RawTables, as_of: date) -> Signals:
    """Clean or aggregate each source table."""
    return Signals(
        accounts=clean_accounts(raw.accounts, as_of),
        activity=user_activity(raw.users, as_of),
        adoption=feature_adoption(raw.events, as_of),
        subscriptions=clean_subscriptions(raw.subscriptions),
        support=support_summary(raw.tickets, as_of),
    )


def drop_null_account_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null `account_id`."""
    return df.filter("account_id IS NOT NULL")


def distinct_account_ids(accounts: DataFrame) -> DataFrame:
    """Return the distinct non-null account IDs."""
    return drop_null_account_ids(accounts).select("account_id").distinct()


def distinct_account_plans(accounts: DataFrame) -> DataFrame:
    """Return the distinct (`account_id`, `plan_tier`) pairs, excluding null account IDs."""
    return drop_null_account_ids(accounts).select("account_id", "plan_tier").distinct()


def each_event_once(events: DataFrame) -> DataFrame:
    """Deduplicate events by `event_id`. Duplicates are identical, so any one of them is kept."""
    return first_per_key(events, ["event_id"], asc_nulls_last("event_id"))


def clean_accounts(accounts: DataFrame, as_of: date) -> DataFrame:
    """Parse the account master's date columns and add days to renewal and tenure."""
    parsed_df = drop_null_account_ids(accounts).selectExpr(
        *ACCOUNT_PROFILE_COLUMNS,
        f"{try_parse_date('start_date')} AS start_date",
        f"{try_parse_date('renewal_date')} AS renewal_date",
    )
    return parsed_df.selectExpr(
        "*",
        f"datediff(renewal_date, {sql_literal(as_of)}) AS days_to_renewal",
        f"datediff({sql_literal(as_of)}, start_date) AS tenure_days",
    )


def clean_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Select contract and payment status by account, and parse the renewal date."""
    return drop_null_account_ids(subscriptions).selectExpr(
        "account_id",
        "plan_tier",
        "mrr",
        "contract_status",
        f"{try_parse_date('renewal_date')} AS renewal_date",
        "payment_status",
    )


def user_activity(
    users: DataFrame, as_of: date, days: int = SIGNAL_WINDOW_DAYS
) -> DataFrame:
    """Compute total users, users active within `days`, and days since last login per account."""
    user_aggs = aliased_exprs(
        login_age=f"datediff({sql_literal(as_of)}, max({try_parse_date('last_login_at')}))"
    )
    account_aggs = aliased_exprs(
        total_users="count(user_id)",
        active_users_30d=f"count(user_id) FILTER (WHERE login_age <= {days})",
        login_recency_days="min(login_age)",
    )
    logins = users.groupBy("account_id", "user_id").agg(*user_aggs)
    return logins.groupBy("account_id").agg(*account_aggs)


def feature_adoption(
    events: DataFrame, as_of: date, days: int = SIGNAL_WINDOW_DAYS
) -> DataFrame:
    """Aggregate recent feature and session metrics per account. Each event counts as a session."""
    agg_exprs = aliased_exprs(
        adopted_features_30d="count(DISTINCT feature_name)",
        total_sessions_30d="count(*)",
        avg_session_minutes_30d="round(avg(session_minutes), 1)",
    )
    return (
        filter_trailing_window(events, "event_time", as_of, days)
        .groupBy("account_id")
        .agg(*agg_exprs)
    )


def support_summary(
    tickets: DataFrame, as_of: date, days: int = SIGNAL_WINDOW_DAYS
) -> DataFrame:
    """Aggregate recent ticket and CSAT metrics per account. Mean hours include open tickets."""
    agg_exprs = aliased_exprs(
        ticket_count_30d="count(*)",
        critical_tickets_30d=f"count_if({IS_CRITICAL_TICKET})",
        avg_resolution_hours_30d="round(avg(resolution_hours), 1)",
        avg_csat_30d=round_half_away(f"avg({CSAT_SCORE_EXPR})", 2),
        open_tickets_30d=f"count_if(status IN ({sql_list(OPEN_STATUSES)}))",
    )
    return (
        filter_trailing_window(tickets, "created_at", as_of, days)
        .groupBy("account_id")
        .agg(*agg_exprs)
    )


def usage_daily(
    events: DataFrame, as_of: date, days: int = TREND_WINDOW_DAYS
) -> DataFrame:
    """Aggregate events, distinct users and minutes per account and day, omitting inactive days."""
    return aggregate_daily_usage(
        filter_trailing_window(events, "event_time", as_of, days, alias="event_date")
    )


def aggregate_daily_usage(events: DataFrame) -> DataFrame:
    """Compute daily usage metrics from events that already have an `event_date` column."""
    agg_exprs = aliased_exprs(
        daily_events="count(*)",
        daily_active_users="count(DISTINCT user_id)",
        daily_session_minutes="sum(session_minutes)",
    )
    return events.groupBy(*ACCOUNT_DAY_KEYS).agg(*agg_exprs)


def account_engagement(
    accounts: DataFrame, activity: DataFrame, adoption: DataFrame
) -> DataFrame:
    """Join login and feature metrics for cleaned accounts that have users and recent events."""
    metrics_df = activity.join(adoption, "account_id")
    return skew_safe_join(accounts, metrics_df, ["account_id"], "inner").select(
        "account_id",
        "account_name",
        "segment",
        "plan_tier",
        "active_users_30d",
        "login_recency_days",
        "adopted_features_30d",
        "avg_session_minutes_30d",
    )


def top_active_accounts(engagement: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` engagement rows with the most active users."""
    return top_k_rows(engagement, "active_users_30d", k)
