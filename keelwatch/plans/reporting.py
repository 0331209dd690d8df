"""Reports built solely from the stored health table, with ad hoc account filters."""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from keelwatch.operators import dashboard, reports
from keelwatch.runtime import run_concurrently
from keelwatch.sources import schemas
from keelwatch.sources.warehouse import Warehouse

_PORTFOLIO_REPORTS = {
    "exec_kpis": reports.exec_kpis,
    "risk_segments": reports.risk_segments,
    "load_account_health": reports.rank_by_health_score,
    "top_high_risk_accounts": reports.top_high_risk_accounts,
    "segment_risk_arr": reports.segment_risk_arr,
    "plan_arr_at_risk": reports.plan_arr_at_risk,
    "csm_call_list": reports.csm_call_list,
}
_ADDITIONAL_REPORTS = {
    "band_distribution": reports.band_distribution,
    "renewal_outlook": reports.renewal_outlook,
    "priority_accounts": reports.priority_accounts,
    "filtered_kpis": dashboard.filtered_kpis,
}
MORNING_REPORT_NAMES = (*_PORTFOLIO_REPORTS, "account_detail")
REPORT_NAMES = (*MORNING_REPORT_NAMES, *_ADDITIONAL_REPORTS)


@dataclass(frozen=True)
class ReportFilter:
    """Account filters for a report; an empty collection disables that filter.

    `account_name` only selects the `account_detail` row, which defaults to the lowest-scoring one.
    """

    segments: Collection[str] = ()
    plans: Collection[str] = ()
    regions: Collection[str] = ()
    risk_bands: Collection[str] = ()
    account_name: str | None = None


def build_gold_report(
    warehouse: Warehouse, report_name: str, filters: ReportFilter = ReportFilter()
) -> DataFrame:
    """Build one of `REPORT_NAMES`. Raises `MissingTableError` if no health table is published."""
    health = dashboard.filter_accounts(
        warehouse.read(schemas.ACCOUNT_HEALTH),
        filters.segments,
        filters.plans,
        filters.regions,
        filters.risk_bands,
    )
    if report_name == "account_detail":
        view = dashboard.with_view_columns(health, "selection", filters.account_name)
        return dashboard.account_detail(view).drop("view_name")
    return (_PORTFOLIO_REPORTS | _ADDITIONAL_REPORTS)[report_name](health)


def write_report_pack(
    warehouse: Warehouse, pack_name: str, filters: ReportFilter = ReportFilter()
) -> dict[str, DataFrame]:
    """Overwrite the morning reports under `reports/packs/<pack_name>`, and read them back."""
    if not re.fullmatch(r"[\w-]+", pack_name):
        raise ValueError(
            f"A pack's name may hold only letters, digits, _ and -: {pack_name!r}"
        )

    def write_report(report_name: str) -> DataFrame:
        report_df = build_gold_report(warehouse, report_name, filters)
        path = warehouse.path("reports", "packs", pack_name, report_name)
        report_df.write.parquet(path, mode="overwrite")
        return warehouse.spark.read.schema(report_df.schema).parquet(path)

    report_dfs = run_concurrently(
        warehouse.spark, [partial(write_report, name) for name in MORNING_REPORT_NAMES]
    )
    return dict(zip(MORNING_REPORT_NAMES, report_dfs))
