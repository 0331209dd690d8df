"""Compute account health from signals: features, sub-scores, risk band, reason and next action.

After `account_features` has joined the signals, every step is a projection that appends columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from keelwatch.config import DEFAULT_SCORING, DIMENSIONS, ScoringConfig
from keelwatch.functions.numbers import ratio_or_zero, round_half_away
from keelwatch.functions.rules import IS_BAD_PAYMENT
from keelwatch.functions.sql import any_of, case_when, map_lookup
from keelwatch.operators.joins import skew_safe_join, full_outer_join_all, union_by_name
from keelwatch.operators.signals import (
    ACCOUNT_PROFILE_COLUMNS,
    Signals,
    distinct_account_ids,
)

SIGNAL_COLUMNS = (
    "total_users",
    "active_users_30d",
    "login_recency_days",
    "adopted_features_30d",
    "total_sessions_30d",
    "avg_session_minutes_30d",
    "ticket_count_30d",
    "critical_tickets_30d",
    "avg_resolution_hours_30d",
    "avg_csat_30d",
    "open_tickets_30d",
)
BILLING_COLUMNS = ("contract_status", "payment_status", "mrr")
FEATURE_COLUMNS = (
    *ACCOUNT_PROFILE_COLUMNS,
    "days_to_renewal",
    "tenure_days",
    *SIGNAL_COLUMNS,
    *BILLING_COLUMNS,
)
SUB_SCORES = tuple(f"{dimension}_score" for dimension in DIMENSIONS)
VERDICT_COLUMNS = ("health_score", "churn_risk_band", "risk_reason", "next_best_action")

_UNPUBLISHED_COLUMNS = (
    "total_users",
    "critical_tickets_30d",
    "open_tickets_30d",
    "mrr",
)
HEALTH_COLUMNS = (
    *(name for name in FEATURE_COLUMNS if name not in _UNPUBLISHED_COLUMNS),
    *VERDICT_COLUMNS,
)

# Round scores to this precision so that floating-point error cannot push one across a threshold.
SCORE_DECIMALS = 9


def join_signals(
    accounts: DataFrame, subscriptions: DataFrame, signal_tables: Sequence[DataFrame]
) -> DataFrame:
    """Join accounts to the per-account `signal_tables`, with one row per account row and subscription.

    Spark can split a skewed key on either side of an inner join, but only on the left side of a
    left join. Subscriptions are therefore inner-joined, and accounts without one are unioned in.
    """
    billing = subscriptions.select("account_id", *BILLING_COLUMNS)
    unbilled = skew_safe_join(
        accounts, distinct_account_ids(billing), ["account_id"], "left_anti"
    )
    with_billing = union_by_name([accounts.join(billing, "account_id"), unbilled])
    return skew_safe_join(
        with_billing, full_outer_join_all(signal_tables, ["account_id"]), ["account_id"]
    )


def with_signal_defaults(
    df: DataFrame, config: ScoringConfig = DEFAULT_SCORING
) -> DataFrame:
    """Fill null signals with defaults. Missing data means no activity, so most default to 0."""
    defaults = dict.fromkeys(SIGNAL_COLUMNS, 0) | {
        "login_recency_days": config.default_login_recency_days,
        "avg_csat_30d": config.default_csat,
    }
    return df.fillna(
        {name: value for name, value in defaults.items() if name in df.columns}
    )


def account_features(
    signals: Signals, config: ScoringConfig = DEFAULT_SCORING
) -> DataFrame:
    """Return every account row with its usage, support and billing signals."""
    signal_tables = [signals.activity, signals.adoption, signals.support]
    joined = join_signals(signals.accounts, signals.subscriptions, signal_tables)
    return with_signal_defaults(joined, config).selectExpr(*FEATURE_COLUMNS)


def usage_score(config: ScoringConfig = DEFAULT_SCORING) -> str:
    """Build SQL scoring active user share, feature breadth and event volume, minus a stale login penalty."""
    active_points = ratio_or_zero(
        f"{config.active_share_points}D * active_users_30d", "total_users"
    )
    breadth_points = _capped_points(
        "adopted_features_30d", config.breadth_points, config.full_breadth_features
    )
    volume_points = _capped_points(
        "total_sessions_30d", config.volume_points, config.full_volume_events
    )
    stale_penalty = _linear_penalty(
        f"login_recency_days - {config.login_grace_days}", config.stale_day_penalty
    )
    capped_penalty = f"least({stale_penalty}, {config.max_stale_penalty})"
    return _clamp_score(
        f"{active_points} + {breadth_points} + {volume_points} - {capped_penalty}"
    )


def support_score(config: ScoringConfig = DEFAULT_SCORING) -> str:
    """Build SQL for 100 minus penalties for ticket volume, severity, slow resolution and low CSAT."""
    excess_hours = f"avg_resolution_hours_30d - {config.target_resolution_hours}"
    penalties = [
        _linear_penalty(
            f"ticket_count_30d - {config.free_tickets}", config.extra_ticket_penalty
        ),
        _linear_penalty("critical_tickets_30d", config.critical_ticket_penalty),
        _linear_penalty(excess_hours, config.slow_hour_penalty),
        _linear_penalty(
            f"{config.target_csat} - avg_csat_30d", config.csat_point_penalty
        ),
    ]
    return _clamp_score(" - ".join(["100", *penalties]))


def growth_score(config: ScoringConfig = DEFAULT_SCORING) -> str:
    """Build SQL scoring contract and payment status, minus a penalty for an upcoming renewal."""
    contract_points = map_lookup(
        "contract_status", config.growth_contract_points, config.other_contract_points
    )
    payment_points = map_lookup(
        "payment_status", config.growth_payment_points, config.other_payment_points
    )
    renewal_cases = [
        (f"days_to_renewal < {days}", penalty)
        for days, penalty in sorted(config.renewal_penalties)
    ]
    return _clamp_score(
        f"{contract_points} + {payment_points} - {case_when(renewal_cases, 0)}"
    )


def relationship_score(config: ScoringConfig = DEFAULT_SCORING) -> str:
    """Build SQL scoring tenure and contract status. A null tenure gets full tenure points."""
    tenure_points = _capped_points(
        "tenure_days", config.tenure_points, config.full_tenure_days
    )
    contract_points = map_lookup(
        "contract_status", config.relationship_contract_points, 0
    )
    return _clamp_score(f"{tenure_points} + {contract_points}")


def _capped_points(column: str, max_points: float, target: float) -> str:
    return f"least({max_points}D * {column} / {target}, {max_points})"


def _linear_penalty(excess_expr: str, rate: float) -> str:
    return f"{rate}D * greatest({excess_expr}, 0)"


def _clamp_score(score_expr: str) -> str:
    return f"round(least(greatest({score_expr}, 0D), 100D), {SCORE_DECIMALS})"


def weighted_score(weights_pct: Mapping[str, float | str]) -> str:
    """Build SQL for the weighted sum of sub-scores. Each weight is a number or a column name."""
    terms = [
        f"{dimension}_score * {weight}" for dimension, weight in weights_pct.items()
    ]
    return round_half_away(f"({' + '.join(terms)}) / 100", SCORE_DECIMALS)


def risk_conditions(config: ScoringConfig = DEFAULT_SCORING) -> dict[str, str]:
    """Return the named SQL predicates used to derive risk bands, reasons and actions."""
    renewal_imminent = f"days_to_renewal <= {config.imminent_renewal_days}"
    return {
        "bad_payment": IS_BAD_PAYMENT,
        "inactive": "active_users_30d = 0",
        "stale_logins": f"login_recency_days > {config.stale_login_days}",
        "low_adoption": f"adopted_features_30d <= {config.low_adoption_features}",
        "critical_tickets": f"critical_tickets_30d >= {config.critical_ticket_limit}",
        "dissatisfied": f"avg_csat_30d < {config.dissatisfied_below}",
        "inactive_at_renewal": f"({renewal_imminent} AND active_users_30d = 0)",
        "weak_at_renewal": f"({renewal_imminent} AND raw_score < {config.weak_below})",
        "renewal_near": f"days_to_renewal <= {config.near_renewal_days}",
        "contract_at_risk": "contract_status = 'At Risk'",
    }


def risk_band(
    score_expr: str,
    high_below: float | str,
    medium_below: float | str,
    config: ScoringConfig = DEFAULT_SCORING,
) -> str:
    """Build SQL assigning High, Medium or Low. Payment, renewal and contract risks override a good score."""
    conditions = risk_conditions(config)
    high_conditions = [
        f"{score_expr} < {high_below}",
        conditions["bad_payment"],
        conditions["inactive_at_renewal"],
    ]
    medium_conditions = [
        f"{score_expr} < {medium_below}",
        conditions["renewal_near"],
        conditions["contract_at_risk"],
    ]
    return case_when(
        [(any_of(high_conditions), "High"), (any_of(medium_conditions), "Medium")],
        "Low",
    )


def score_accounts(
    features: DataFrame, config: ScoringConfig = DEFAULT_SCORING
) -> DataFrame:
    """Append the four sub-scores, `raw_score`, and the published score, band, reason and action.

    Rules are evaluated on `raw_score`, so 39.99 is displayed as 40.0 but is still High. Band and
    reason are independent: an account can be High on its score alone, with no specific reason.
    """
    conditions = risk_conditions(config)

    def build_message_expr(messages: Mapping[str, str], default: str) -> str:
        return case_when(
            ((conditions[name], message) for name, message in messages.items()), default
        )

    band_expr = risk_band("raw_score", config.high_below, config.medium_below, config)
    return (
        features.selectExpr(
            "*",
            f"{usage_score(config)} AS usage_score",
            f"{support_score(config)} AS support_score",
            f"{growth_score(config)} AS growth_score",
            f"{relationship_score(config)} AS relationship_score",
        )
        .selectExpr("*", f"{weighted_score(config.weights_pct)} AS raw_score")
        .selectExpr(
            "*",
            "round(raw_score, 1) AS health_score",
            f"{band_expr} AS churn_risk_band",
            f"{build_message_expr(config.reasons, config.default_reason)} AS risk_reason",
            f"{build_message_expr(config.actions, config.default_action)} AS next_best_action",
        )
    )


def account_health(
    signals: Signals, config: ScoringConfig = DEFAULT_SCORING
) -> DataFrame:
    """Build the main output table: each account's signals, score, band, reason and next action."""
    return score_accounts(account_features(signals, config), config).selectExpr(
        *HEALTH_COLUMNS
    )
