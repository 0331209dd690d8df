"""Simulate the impact of each playbook remedy on at-risk accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.config import DEFAULT_SCORING, ScoringConfig
from keelwatch.functions.rules import IS_AT_RISK, IS_BAD_PAYMENT
from keelwatch.functions.sql import sql_list, sql_literal
from keelwatch.operators.scoring import SCORE_DECIMALS, score_accounts


def build_playbook(
    config: ScoringConfig = DEFAULT_SCORING,
) -> dict[str, dict[str, str]]:
    """Map each remedy to the feature columns it overrides and their new SQL expressions."""
    target_feature_count = config.full_breadth_features
    return {
        "billing": {
            "payment_status": f"if({IS_BAD_PAYMENT}, 'Current', payment_status)"
        },
        "engagement": {
            "active_users_30d": "if(total_users > 0, total_users, active_users_30d)",
            "login_recency_days": "if(total_users > 0, 0, login_recency_days)",
        },
        "enablement": {
            "adopted_features_30d": f"greatest(adopted_features_30d, {target_feature_count})"
        },
        "escalation": {"critical_tickets_30d": "0"},
        "satisfaction": {
            "avg_csat_30d": f"greatest(avg_csat_30d, {sql_literal(config.target_csat)})"
        },
    }


def remedy_impact(
    features: DataFrame, config: ScoringConfig = DEFAULT_SCORING
) -> DataFrame:
    """Pair each at-risk row with every remedy that alone raises its score or changes its band."""
    remedies = build_playbook(config)
    column_exprs = {}
    for remedy, overrides in remedies.items():
        for name, expr in overrides.items():
            column_exprs[name] = (
                f"if(remedy = {sql_literal(remedy)}, {expr}, {column_exprs.get(name, name)})"
            )
    # Select rows with generators (explode, inline), since a filter would recompute the scores.
    candidates = score_accounts(features, config).selectExpr(
        *features.columns,
        "raw_score AS current_score",
        "churn_risk_band AS current_band",
        f"explode(if({IS_AT_RISK}, array({sql_list(remedies)}), NULL)) AS remedy",
    )
    adjusted = candidates.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    )
    has_impact = "raw_score > current_score OR churn_risk_band != current_band"
    outcome_expr = f"""struct(churn_risk_band AS new_band, health_score AS new_health_score,
                         round(raw_score - current_score, {SCORE_DECIMALS}) AS score_gain)"""
    output_columns = ["account_id", "arr", "remedy", "current_band"]
    rescored = score_accounts(adjusted, config)
    return rescored.selectExpr(
        *output_columns, f"inline(if({has_impact}, array({outcome_expr}), NULL))"
    )
