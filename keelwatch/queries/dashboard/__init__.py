"""Dashboard panel queries for each saved view."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from keelwatch.config import DEFAULT_AS_OF, DEFAULT_SCORING, ScoringConfig
from keelwatch.operators import dashboard
from keelwatch.plans.publishing import refresh_dashboard
from keelwatch.queries.scores import account_health
from keelwatch.sources.extracts import Extracts
from keelwatch.sources.schemas import ACCOUNTS, DASHBOARD_KPIS, DASHBOARD_VIEWS
from keelwatch.sources.warehouse import Warehouse


def _read_views(spark: SparkSession, folder: str) -> DataFrame:
    return Extracts(spark, folder).read(DASHBOARD_VIEWS)


def _health_by_view(
    spark: SparkSession, folder: str, as_of: date, config: ScoringConfig
) -> DataFrame:
    health = account_health(spark, folder, as_of, config)
    return dashboard.apply_views(health, _read_views(spark, folder))


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return the available values for the dashboard's four filters."""
    return dashboard.filter_options(Extracts(spark, folder).read(ACCOUNTS))


def filter_accounts(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    config: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Return each view's accounts, which also populate its health score vs. ARR chart."""
    return dashboard.health_vs_arr(_health_by_view(spark, folder, as_of, config))


def view_kpis(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    config: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Compute each view's KPIs on demand without writing any tables."""
    return dashboard.view_kpis(
        _health_by_view(spark, folder, as_of, config), _read_views(spark, folder)
    )


def executive_summary(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    config: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Generate a short plain-language summary of each view."""
    view_accounts = _health_by_view(spark, folder, as_of, config)
    return dashboard.executive_summary(view_accounts, _read_views(spark, folder))


def account_overview(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    config: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Return each view's accounts, formatted for display."""
    return dashboard.account_overview(_health_by_view(spark, folder, as_of, config))


def account_detail(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    config: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Return details of each view's selected account, falling back to the lowest-scoring one."""
    return dashboard.account_detail(_health_by_view(spark, folder, as_of, config))


def segment_band_counts(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    config: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Count each view's accounts by segment and risk band."""
    return dashboard.segment_band_counts(_health_by_view(spark, folder, as_of, config))


def plan_band_arr(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    config: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Aggregate each view's ARR at risk by plan and risk band."""
    return dashboard.plan_band_arr(_health_by_view(spark, folder, as_of, config))


def dashboard_refresh(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    config: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Write all dashboard tables and return each view's KPIs."""
    health = account_health(spark, folder, as_of, config)
    warehouse = Warehouse.scratch(spark)
    refresh_dashboard(health, _read_views(spark, folder), warehouse)
    return warehouse.read(DASHBOARD_KPIS)
