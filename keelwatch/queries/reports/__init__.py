"""Portfolio reports and prioritized account lists."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from keelwatch.config import DEFAULT_AS_OF, DEFAULT_SCORING, ScoringConfig
from keelwatch.operators import reports
from keelwatch.queries.scores import account_health


def exec_kpis(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    config: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Aggregate all accounts into a single row of executive KPIs."""
    return reports.exec_kpis(account_health(spark, folder, as_of, config))


def risk_segments(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    config: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Summarize accounts, risk bands and ARR at risk by segment, plan and region."""
    return reports.risk_segments(account_health(spark, folder, as_of, config))


def band_distribution(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    config: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Summarize accounts, scores, revenue and customer satisfaction by risk band."""
    return reports.band_distribution(account_health(spark, folder, as_of, config))


def segment_risk_arr(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    config: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Rank segments by the ARR of their high-risk accounts."""
    return reports.segment_risk_arr(account_health(spark, folder, as_of, config))


def plan_arr_at_risk(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    config: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Rank plans by ARR at risk."""
    return reports.plan_arr_at_risk(account_health(spark, folder, as_of, config))


def renewal_outlook(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    config: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Summarize total and at-risk revenue due for renewal in the next quarter and beyond."""
    return reports.renewal_outlook(account_health(spark, folder, as_of, config))


def top_high_risk_accounts(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    config: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Return the top 20 high-risk accounts by revenue, with risk reason and next best action."""
    return reports.top_high_risk_accounts(account_health(spark, folder, as_of, config))


def csm_call_list(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    config: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Return the top 20 at-risk accounts by revenue for each customer success manager."""
    return reports.csm_call_list(account_health(spark, folder, as_of, config))


def load_account_health(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    config: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Return the full health table, ranked by ascending health score."""
    return reports.rank_by_health_score(account_health(spark, folder, as_of, config))


def priority_accounts(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    config: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Return accounts in both the top revenue quartile and the bottom health score quartile."""
    return reports.priority_accounts(account_health(spark, folder, as_of, config))
