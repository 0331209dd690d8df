"""Tests for the scoring rules, using hand-calculated expected values."""

from __future__ import annotations

from datetime import date

import pyarrow as pa
import pytest

from keelwatch.config import (
    DEFAULT_ACTION,
    DEFAULT_REASON,
    NEXT_ACTIONS,
    RISK_REASONS,
    ScoringConfig,
)
from keelwatch.operators.scenarios import weight_scenarios
from keelwatch.operators.scoring import SUB_SCORES, score_accounts
from keelwatch.queries import scores
from keelwatch.sources.schemas import SCORE_WEIGHTS

# Maps a short alias to (column, value) for an account with the maximum possible score.
PERFECT_FEATURES = {
    "users": ("total_users", 10),
    "active": ("active_users_30d", 10),
    "recency": ("login_recency_days", 0),
    "features": ("adopted_features_30d", 8),
    "events": ("total_sessions_30d", 200),
    "tickets": ("ticket_count_30d", 1),
    "critical": ("critical_tickets_30d", 0),
    "hours": ("avg_resolution_hours_30d", 10.0),
    "csat": ("avg_csat_30d", 5.0),
    "contract": ("contract_status", "Active"),
    "payment": ("payment_status", "Current"),
    "renewal": ("days_to_renewal", 200),
    "tenure": ("tenure_days", 730),
}
INACTIVE_FEATURES = dict(
    users=0, active=0, recency=90, features=0, events=0, tickets=0, hours=0, csat=3
)
WEAK_FEATURES = dict(active=1, features=2, csat=3)

# Each case: (feature overrides, sub-scores, rounded health score, risk band, reason key, action key).
CASES = {
    "the best score is 96": ({}, (90, 100, 100, 100), 96.0, "Low", None, None),
    "usage points are capped": (
        dict(features=12, events=9000, recency=-3),
        (90, 100, 100, 100),
        96.0,
        "Low",
        None,
        None,
    ),
    "no signals and no subscription": (
        dict(INACTIVE_FEATURES, contract=None, payment=None, tenure=365),
        (0, 70, 70, 35),
        36.8,
        "High",
        "inactive",
        "inactive",
    ),
    "a late payment overrides the score": (
        dict(payment="Overdue"),
        (90, 100, 80, 100),
        93.0,
        "High",
        "bad_payment",
        "bad_payment",
    ),
    "statuses match exactly": (
        dict(payment="failed", contract="Active "),
        (90, 100, 70, 70),
        87.0,
        "Low",
        None,
        None,
    ),
    "a churned contract can be Low": (
        dict(contract="Churned"),
        (90, 100, 30, 70),
        81.0,
        "Low",
        None,
        None,
    ),
    "a contract at risk is Medium": (
        dict(contract="At Risk"),
        (90, 100, 70, 80),
        88.5,
        "Medium",
        "contract_at_risk",
        None,
    ),
    "renewal in 60 days": (
        dict(renewal=60),
        (90, 100, 97, 100),
        95.6,
        "Medium",
        None,
        "renewal_near",
    ),
    "renewal in 61 days": (
        dict(renewal=61),
        (90, 100, 97, 100),
        95.6,
        "Low",
        None,
        None,
    ),
    "renewal past due": (
        dict(renewal=-5),
        (90, 100, 85, 100),
        93.8,
        "Medium",
        None,
        "renewal_near",
    ),
    "a single feature": (
        dict(features=1),
        (63.75, 100, 100, 100),
        85.5,
        "Low",
        "low_adoption",
        "low_adoption",
    ),
    "heavy support load": (
        dict(tickets=8, critical=3, hours=44),
        (90, 65, 100, 100),
        85.5,
        "Low",
        "critical_tickets",
        "critical_tickets",
    ),
    "low satisfaction": (
        dict(csat=2.5),
        (90, 60, 100, 100),
        84.0,
        "Low",
        "dissatisfied",
        "dissatisfied",
    ),
    "idle just before renewal": (
        dict(active=0, recency=31, renewal=30),
        (40, 100, 92, 100),
        74.8,
        "High",
        "inactive",
        "inactive",
    ),
    "weak just before renewal": (
        dict(WEAK_FEATURES, events=10, renewal=29),
        (12.5, 70, 85, 100),
        53.8,
        "Medium",
        "weak_at_renewal",
        "renewal_near",
    ),
    "39.99 shows as 40.0 and is High": (
        dict(WEAK_FEATURES, events=11, tickets=2, critical=2, hours=224, tenure=365),
        (12.6, 34, 100, 65),
        40.0,
        "High",
        None,
        None,
    ),
    "exactly 40 is not High": (
        dict(WEAK_FEATURES, events=12, tickets=2, critical=2, hours=225, tenure=365),
        (12.7, 33.9, 100, 65),
        40.0,
        "Medium",
        None,
        None,
    ),
    "unknown dates cost nothing": (
        dict(tenure=None, renewal=None),
        (90, 100, 100, 100),
        96.0,
        "Low",
        None,
        None,
    ),
    "a start in the future subtracts": (
        dict(tenure=-73),
        (90, 100, 100, 23),
        84.5,
        "Low",
        None,
        None,
    ),
    "stale sign-ins cost at most ten": (
        dict(recency=31),
        (80, 100, 100, 100),
        92.0,
        "Low",
        "stale_logins",
        "stale_logins",
    ),
    "a stale day costs half a point": (
        dict(recency=17),
        (85, 100, 100, 100),
        94.0,
        "Low",
        None,
        None,
    ),
}


def score_cases(spark, config=ScoringConfig()):
    rows = [
        {"name": name}
        | {
            column: overrides.get(alias, default)
            for alias, (column, default) in PERFECT_FEATURES.items()
        }
        for name, (overrides, *_) in CASES.items()
    ]
    features_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    return {row.name: row for row in score_accounts(features_df, config).collect()}


@pytest.fixture(scope="module")
def scored(spark):
    return score_cases(spark)


@pytest.mark.parametrize("name", CASES)
def test_scoring_matches_expected_values(scored, name):
    _, sub_scores, health_score, band, reason_key, action_key = CASES[name]
    row = scored[name]
    assert tuple(row[column] for column in SUB_SCORES) == sub_scores
    assert (row.health_score, row.churn_risk_band) == (health_score, band)
    assert row.risk_reason == RISK_REASONS.get(reason_key, DEFAULT_REASON)
    assert row.next_best_action == NEXT_ACTIONS.get(action_key, DEFAULT_ACTION)


def test_weights_thresholds_and_messages_are_configurable(spark):
    config = ScoringConfig(
        usage_pct=87.5,
        support_pct=12.5,
        growth_pct=0,
        relationship_pct=0,
        high_below=70,
        reasons={"low_adoption": "They've barely started"},
        actions={},
        default_action="Call",
    )
    row = score_cases(spark, config)["a single feature"]
    assert (row.raw_score, row.churn_risk_band) == (68.28125, "High")
    assert (row.risk_reason, row.next_best_action) == ("They've barely started", "Call")


def test_as_of_date_shifts_all_time_windows(spark, sample_data):
    health = scores.account_health(
        spark, sample_data, as_of=date(2040, 1, 1)
    ).toPandas()
    assert not health[
        ["active_users_30d", "total_sessions_30d", "ticket_count_30d"]
    ].any(axis=None)
    assert health.days_to_renewal.max() < 0
