"""Jobs that publish scores downstream: dashboard tables, a JSON export and score history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.config import DEFAULT_SCORING, ScoringConfig
from keelwatch.operators import dashboard
from keelwatch.operators.history import HISTORY_WEEKS, health_history
from keelwatch.operators.ranking import asc_nulls_last, first_per_key
from keelwatch.operators.scoring import VERDICT_COLUMNS
from keelwatch.operators.signals import RawTables
from keelwatch.runtime import materialize
from keelwatch.sources import schemas
from keelwatch.sources.warehouse import Warehouse

_EXPORT_COLUMNS = ("account_id", "account_name", "csm_name", "arr", *VERDICT_COLUMNS)
_EXPORT_SCHEMA = """account_id string, account_name string, csm_name string, arr bigint,
    health_score double, churn_risk_band string, risk_reason string, next_best_action string,
    as_of_date date"""


def refresh_dashboard(
    health: DataFrame, views: DataFrame, warehouse: Warehouse
) -> None:
    """Overwrite the eight dashboard tables, all computed from one materialized copy of `health`."""
    health = materialize(health)
    view_accounts = dashboard.apply_views(health, views)
    warehouse.replace(
        {
            schemas.DASHBOARD_FILTERS: dashboard.filter_options(health),
            schemas.DASHBOARD_KPIS: dashboard.view_kpis(view_accounts, views),
            schemas.DASHBOARD_SUMMARIES: dashboard.executive_summary(
                view_accounts, views
            ),
            schemas.DASHBOARD_ACCOUNTS: dashboard.account_overview(view_accounts),
            schemas.DASHBOARD_DETAILS: dashboard.account_detail(view_accounts),
            schemas.DASHBOARD_SEGMENT_CHART: dashboard.segment_band_counts(
                view_accounts
            ),
            schemas.DASHBOARD_PLAN_CHART: dashboard.plan_band_arr(view_accounts),
            schemas.DASHBOARD_SCORE_CHART: dashboard.health_vs_arr(view_accounts),
        }
    )


def export_scores(health: DataFrame, folder: str, as_of: date) -> None:
    """Write one UTF-8 JSON line per account to `<folder>/<as_of>`, overwriting that date's export.

    If an account has multiple health rows, the one with the lowest score is exported.
    """
    sort_order = asc_nulls_last(*dict.fromkeys(["health_score", *_EXPORT_COLUMNS]))
    export_df = first_per_key(
        health.select(*_EXPORT_COLUMNS), ["account_id"], sort_order
    )
    export_df.withColumn("as_of_date", F.lit(as_of)).write.json(
        f"{folder}/{as_of}", mode="overwrite", encoding="UTF-8", ignoreNullFields=False
    )


def read_export(spark: SparkSession, folder: str, as_of: date) -> DataFrame:
    """Read the output of `export_scores` for a date, failing on malformed records."""
    return spark.read.json(f"{folder}/{as_of}", _EXPORT_SCHEMA, mode="FAILFAST")


def backfill_history(
    raw: RawTables,
    warehouse: Warehouse,
    dates: Sequence[date],
    config: ScoringConfig = DEFAULT_SCORING,
) -> None:
    """Compute scores for each of `dates` and overwrite only those history table partitions."""
    table = warehouse.table(schemas.HEALTH_HISTORY).open()
    dates = sorted(set(dates))
    for batch_start in range(0, len(dates), HISTORY_WEEKS):
        batch_dates = dates[batch_start : batch_start + HISTORY_WEEKS]
        partitions = list(map(str, batch_dates))
        scores = health_history(raw, batch_dates, config)
        is_rerun = bool(table.partitions(partitions))
        table.replace_partitions(
            partitions, materialize(scores) if is_rerun else scores
        )
