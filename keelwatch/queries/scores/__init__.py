"""Health score queries: sub-scores, risk reasons, history and what-if scenarios."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from keelwatch.config import DEFAULT_AS_OF, DEFAULT_SCORING, ScoringConfig
from keelwatch.operators import history, remedies, scenarios, scoring
from keelwatch.operators.signals import derive_signals
from keelwatch.plans.publishing import backfill_history
from keelwatch.sources.extracts import Extracts
from keelwatch.sources.schemas import HEALTH_HISTORY, SCORE_WEIGHTS
from keelwatch.sources.warehouse import Warehouse


def account_health(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    config: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Return each account's signals, health score, risk band, risk reason and next best action."""
    signals = derive_signals(Extracts(spark, folder).raw_tables(), as_of)
    return scoring.account_health(signals, config)


def account_features(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    config: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Return each account's usage, support and billing signals, with defaults for nulls."""
    signals = derive_signals(Extracts(spark, folder).raw_tables(), as_of)
    return scoring.account_features(signals, config)


def _scored_accounts(
    spark: SparkSession, folder: str, as_of: date, config: ScoringConfig
) -> DataFrame:
    return scoring.score_accounts(
        account_features(spark, folder, as_of, config), config
    )


def account_sub_scores(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    config: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Return each account's usage, support, growth and relationship sub-scores (0-100)."""
    return _scored_accounts(spark, folder, as_of, config).select(
        "account_id", *scoring.SUB_SCORES
    )


def churn_risk_band(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    config: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Return each account's raw and rounded health scores and its risk band."""
    scored = _scored_accounts(spark, folder, as_of, config)
    return scored.select("account_id", "raw_score", "health_score", "churn_risk_band")


def risk_reason(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    config: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Return a human-readable description of each account's primary risk."""
    return _scored_accounts(spark, folder, as_of, config).select(
        "account_id", "risk_reason"
    )


def next_best_action(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    config: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Return the recommended next action for each account's customer success manager."""
    scored = _scored_accounts(spark, folder, as_of, config)
    return scored.select("account_id", "csm_name", "next_best_action")


def weight_scenarios(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    config: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Simulate how accounts and revenue move between risk bands under each saved weight set."""
    weights = Extracts(spark, folder).read(SCORE_WEIGHTS)
    return scenarios.weight_scenarios(
        _scored_accounts(spark, folder, as_of, config), weights, config
    )


def remedy_impact(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    config: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Simulate the score uplift and risk band change from each remedy for each at-risk account."""
    return remedies.remedy_impact(
        account_features(spark, folder, as_of, config), config
    )


def health_backfill(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    config: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Backfill 13 weeks of point-in-time scores and return the history table."""
    raw = Extracts(spark, folder).raw_tables()
    warehouse = Warehouse.scratch(spark)
    backfill_history(raw, warehouse, history.weekly_dates(as_of), config)
    return warehouse.read(HEALTH_HISTORY)


def band_transitions(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    config: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Summarize accounts and revenue by week-over-week risk band transition."""
    dates = history.weekly_dates(as_of)
    scores = history.health_history(Extracts(spark, folder).raw_tables(), dates, config)
    return history.band_transitions(scores, dates[0])


def score_change_drivers(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    config: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Identify the sub-score driving each account's drop of 5 or more points in the last week."""
    dates = history.weekly_dates(as_of, weeks=2)
    scores = history.health_history(Extracts(spark, folder).raw_tables(), dates, config)
    return history.score_change_drivers(scores, *dates, config)
