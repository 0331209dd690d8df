"""Point-in-time health scores, risk band transitions and score change drivers."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.config import (
    DEFAULT_SCORING,
    DIMENSIONS,
    SIGNAL_WINDOW_DAYS,
    ScoringConfig,
)
from keelwatch.functions.dates import try_parse_date, days_before
from keelwatch.functions.numbers import round_half_away
from keelwatch.functions.rules import (
    IS_CRITICAL_TICKET,
    CSAT_SCORE_EXPR,
    WORST_BAND_EXPR,
)
from keelwatch.functions.sql import case_when, sql_list, sql_literal, aliased_exprs
from keelwatch.operators.joins import skew_safe_join
from keelwatch.operators.scoring import (
    BILLING_COLUMNS,
    SIGNAL_COLUMNS,
    SUB_SCORES,
    join_signals,
    score_accounts,
    with_signal_defaults,
)
from keelwatch.operators.signals import (
    RawTables,
    clean_accounts,
    clean_subscriptions,
    drop_null_account_ids,
)
from keelwatch.operators.timeframes import filter_date_range

HISTORY_WEEKS = 13


def weekly_dates(as_of: date, weeks: int = HISTORY_WEEKS) -> list[date]:
    """Return `weeks` dates at seven-day intervals, ending on `as_of`."""
    return [as_of - timedelta(weeks=weeks_ago) for weeks_ago in reversed(range(weeks))]


def health_history(
    raw: RawTables, dates: Sequence[date], config: ScoringConfig = DEFAULT_SCORING
) -> DataFrame:
    """Score every account as of each date, using only activity on or before that date.

    Fact rows are not duplicated per date. Each signal is aggregated into an array with one element
    per date, and accounts are exploded by date only after the last join. The query plan grows with
    the number of dates, so pass about a quarter's worth at a time.
    """
    account_signals = [
        _activity_by_date(raw.users, raw.events, dates, config),
        _adoption_by_date(raw.events, dates),
        _support_by_date(raw.tickets, dates),
    ]
    accounts = join_signals(
        clean_accounts(raw.accounts, max(dates)),
        clean_subscriptions(raw.subscriptions),
        account_signals,
    )
    feature_exprs = {
        name: f"{name}[slot]" for name in SIGNAL_COLUMNS if name in accounts.columns
    } | {
        "avg_resolution_hours_30d": "round(avg_resolution_hours_30d[slot], 1)",
        "avg_csat_30d": round_half_away("avg_csat_30d[slot]", 2),
        "days_to_renewal": "datediff(renewal_date, as_of_date)",
        "tenure_days": "datediff(as_of_date, start_date)",
    }
    features = (
        accounts.selectExpr(
            "*", f"posexplode(array({sql_list(dates)})) AS (slot, as_of_date)"
        )
        .filter("start_date IS NULL OR start_date <= as_of_date")
        .select(
            "as_of_date",
            "account_id",
            "arr",
            *BILLING_COLUMNS,
            *aliased_exprs(**feature_exprs),
        )
    )
    return score_accounts(with_signal_defaults(features, config), config).select(
        "as_of_date",
        "account_id",
        "arr",
        *SUB_SCORES,
        "health_score",
        "churn_risk_band",
    )


def _aggregate_per_date(
    rows: DataFrame, keys: Sequence[str], dates: Sequence[date], **templates: str
) -> DataFrame:
    """Group by `keys` and evaluate each SQL aggregate template into an array, one element per date.

    Templates may use `{as_of}`, the signal window's start date `{since}` and the array index `{slot}`.
    """
    template_params = [
        {
            "as_of": sql_literal(as_of),
            "since": sql_literal(days_before(as_of, SIGNAL_WINDOW_DAYS)),
            "slot": index,
        }
        for index, as_of in enumerate(dates)
    ]
    array_exprs = {
        name: f"array({', '.join(map(template.format_map, template_params))})"
        for name, template in templates.items()
    }
    return rows.groupBy(*keys).agg(*aliased_exprs(**array_exprs))


def _filter_to_signal_windows(
    rows: DataFrame, column: str, dates: Sequence[date]
) -> DataFrame:
    return filter_date_range(
        drop_null_account_ids(rows),
        column,
        days_before(min(dates), SIGNAL_WINDOW_DAYS),
        max(dates),
    )


def _oldest_useful_sighting(first_date: date, config: ScoringConfig) -> date | None:
    """Return the cutoff date before which user activity cannot affect a score, or None.

    Older activity incurs the maximum staleness penalty. Filtering it out leaves scores unchanged
    only if an account with no activity also gets the maximum penalty.
    """
    if config.stale_day_penalty <= 0:
        return None
    days_to_max_penalty = (
        config.login_grace_days + config.max_stale_penalty / config.stale_day_penalty
    )
    if config.default_login_recency_days < days_to_max_penalty:
        return None
    return days_before(
        first_date, max(SIGNAL_WINDOW_DAYS, math.ceil(days_to_max_penalty))
    )


def _activity_by_date(
    users: DataFrame, events: DataFrame, dates: Sequence[date], config: ScoringConfig
) -> DataFrame:
    # The user table stores only the latest login, so events serve as a proxy for earlier ones.
    cutoff_date = _oldest_useful_sighting(min(dates), config)
    last_seen_by_user = _aggregate_per_date(
        filter_date_range(
            events.filter("user_id IS NOT NULL"), "event_time", cutoff_date, max(dates)
        ),
        ["user_id"],
        dates,
        last_seen="max(day) FILTER (WHERE day <= {as_of})",
    )
    account_users = drop_null_account_ids(users).selectExpr(
        "account_id",
        "user_id",
        f"coalesce({try_parse_date('created_at')}, {sql_literal(min(dates))}) AS created",
        f"{try_parse_date('last_login_at')} AS login",
    )
    user_activity = _aggregate_per_date(
        skew_safe_join(account_users, last_seen_by_user, ["user_id"]),
        ["account_id", "user_id"],
        dates,
        listed="min(created) <= {as_of}",
        last_login="""max(greatest(if(login <= {as_of}, login, NULL), last_seen[{slot}]))
                      FILTER (WHERE created <= {as_of})""",
    )
    return _aggregate_per_date(
        user_activity,
        ["account_id"],
        dates,
        total_users="count_if(listed[{slot}])",
        active_users_30d="count_if(last_login[{slot}] >= {since})",
        login_recency_days="datediff({as_of}, max(last_login[{slot}]))",
    )


def _adoption_by_date(events: DataFrame, dates: Sequence[date]) -> DataFrame:
    feature_usage = _aggregate_per_date(
        _filter_to_signal_windows(events, "event_time", dates),
        ["account_id", "feature_name"],
        dates,
        events="count(*) FILTER (WHERE day >= {since} AND day <= {as_of})",
    )
    return _aggregate_per_date(
        feature_usage,
        ["account_id"],
        dates,
        adopted_features_30d="count(feature_name) FILTER (WHERE events[{slot}] > 0)",
        total_sessions_30d="sum(events[{slot}])",
    )


def _support_by_date(tickets: DataFrame, dates: Sequence[date]) -> DataFrame:
    in_window = "day >= {since} AND day <= {as_of}"
    return _aggregate_per_date(
        _filter_to_signal_windows(tickets, "created_at", dates).selectExpr(
            "*", f"{IS_CRITICAL_TICKET} AS critical", f"{CSAT_SCORE_EXPR} AS csat"
        ),
        ["account_id"],
        dates,
        ticket_count_30d=f"count(*) FILTER (WHERE {in_window})",
        critical_tickets_30d=f"count(*) FILTER (WHERE critical AND {in_window})",
        avg_resolution_hours_30d=f"avg(resolution_hours) FILTER (WHERE {in_window})",
        avg_csat_30d=f"avg(csat) FILTER (WHERE {in_window})",
    )


def band_transitions(history: DataFrame, first_date: date) -> DataFrame:
    """Aggregate accounts and ARR by week-over-week risk band transition, for dates after `first_date`.

    An account with several rows on a date counts once, with its worst band and highest ARR. An
    account with no score a week earlier has `from_band` set to `New`.
    """
    account_window = Window.partitionBy("account_id").orderBy(F.unix_date("as_of_date"))
    previous_band = F.first("to_band").over(account_window.rangeBetween(-7, -7))
    return (
        history.groupBy("account_id", "as_of_date")
        .agg(*aliased_exprs(to_band=WORST_BAND_EXPR, arr="zeroifnull(max(arr))"))
        .withColumn("from_band", F.coalesce(previous_band, F.lit("New")))
        .filter(F.col("as_of_date") > first_date)
        .groupBy("as_of_date", "from_band", "to_band")
        .agg(*aliased_exprs(accounts="count(*)", total_arr="sum(arr)"))
    )


def score_change_drivers(
    history: DataFrame,
    start_date: date,
    end_date: date,
    config: ScoringConfig = DEFAULT_SCORING,
    min_drop: float = 5,
) -> DataFrame:
    """Break down the score change by dimension for accounts that lost at least `min_drop` points."""

    def avg_score_expr(as_of: date, dimension: str) -> str:
        return (
            f"avg({dimension}_score) FILTER (WHERE as_of_date = {sql_literal(as_of)})"
        )

    change_exprs = {
        dimension: f"({avg_score_expr(end_date, dimension)} - {avg_score_expr(start_date, dimension)}) * {weight_pct} / 100"
        for dimension, weight_pct in config.weights_pct.items()
    }
    change_exprs["total"] = " + ".join(change_exprs.values())
    rounded_exprs = {
        f"{name}_change": round_half_away(expr, 6)
        for name, expr in change_exprs.items()
    }
    min_change = (
        f"least({', '.join(f'{dimension}_change' for dimension in DIMENSIONS)})"
    )
    main_driver = case_when(
        (f"{dimension}_change = {min_change}", dimension) for dimension in DIMENSIONS
    )
    return (
        history.filter(F.col("as_of_date").isin(start_date, end_date))
        .groupBy("account_id")
        .agg(*aliased_exprs(**rounded_exprs))
        .filter(F.col("total_change") <= -min_drop)
        .selectExpr("*", f"{main_driver} AS main_driver")
    )
