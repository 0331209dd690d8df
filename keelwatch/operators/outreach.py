"""Outreach recommendations: the user to contact and the feature to promote for each account."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.config import SIGNAL_WINDOW_DAYS, TREND_WINDOW_DAYS
from keelwatch.functions.dates import days_before
from keelwatch.functions.sql import sql_literal, aliased_exprs
from keelwatch.operators.joins import skew_safe_join
from keelwatch.operators.ranking import first_per_key, with_preceding_sum
from keelwatch.operators.signals import distinct_account_plans, drop_null_account_ids
from keelwatch.operators.timeframes import filter_date_range, filter_trailing_window
from keelwatch.runtime import materialize


def account_champions(
    users: DataFrame, events: DataFrame, as_of: date, days: int = TREND_WINDOW_DAYS
) -> DataFrame:
    """Return each account's champion: the user in `users` most active in the last `days` days.

    Activity is measured in days rather than events so that a script does not outrank a person.
    Ties go to the most recently seen user. A champion with high `quiet_days` may have left the
    company.
    """
    user_keys = ["account_id", "user_id"]
    activity = (
        filter_date_range(events, "event_time", days_before(as_of, days - 1), as_of)
        .groupBy(*user_keys)
        .agg(*aliased_exprs(active_days="count(DISTINCT day)", last_seen="max(day)"))
    )
    distinct_users = users.groupBy(*user_keys).agg(
        *aliased_exprs(is_admin="any(is_admin IS TRUE)")
    )
    order_by = [F.desc("active_days"), F.desc("last_seen"), F.asc("user_id")]
    champions = first_per_key(
        distinct_users.join(activity, user_keys), ["account_id"], order_by
    )
    return champions.selectExpr(
        "*", f"datediff({sql_literal(as_of)}, last_seen) AS quiet_days"
    )


def recommend_next_features(
    accounts: DataFrame, events: DataFrame, as_of: date, days: int = SIGNAL_WINDOW_DAYS
) -> DataFrame:
    """For each account and plan, return the plan's most popular feature the account does not use.

    Avoids a cross join of accounts and features: features are ranked within each plan, and an
    account's best unused rank is either the first rank or directly follows a rank it uses.
    """
    account_plans = distinct_account_plans(accounts)
    feature_usage = (
        filter_trailing_window(drop_null_account_ids(events), "event_time", as_of, days)
        .filter("feature_name IS NOT NULL")
        .select("account_id", "feature_name")
        .distinct()
    )
    adopted = materialize(
        skew_safe_join(feature_usage, account_plans, ["account_id"], "inner")
    )
    popularity = adopted.groupBy("plan_tier", "feature_name").agg(
        *aliased_exprs(peers_using="count(*)")
    )
    order_by = [F.desc("peers_using"), "feature_name"]
    feature_ranks = materialize(
        with_preceding_sum(popularity, "rank", order_by, per=["plan_tier"])
    )

    adopted_ranks = skew_safe_join(
        adopted, feature_ranks, ["plan_tier", "feature_name"]
    )
    first_unused_ranks = (
        adopted_ranks.selectExpr(
            *account_plans.columns,
            "stack(2, rank, true, rank + 1, false) AS (rank, in_use)",
        )
        .unionByName(account_plans.selectExpr("*", "0L AS rank", "false AS in_use"))
        .groupBy(*account_plans.columns, "rank")
        .agg(*aliased_exprs(in_use="any(in_use)"))
        .filter("NOT in_use")
        .groupBy(*account_plans.columns)
        .agg(*aliased_exprs(rank="min(rank)"))
    )
    recommendations = skew_safe_join(
        first_unused_ranks, feature_ranks, ["plan_tier", "rank"], "inner"
    )
    return recommendations.select(
        "account_id", "plan_tier", "feature_name", "peers_using"
    )
