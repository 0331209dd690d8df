"""Tests for sort order, summary text and individual views in the reports and dashboard."""

from __future__ import annotations

import pyarrow.compute as pc
import pytest

from keelwatch.operators import dashboard, reports
from keelwatch.queries.scores import account_health
from keelwatch.runtime import materialize
from keelwatch.sources.extracts import Extracts
from keelwatch.sources.schemas import DASHBOARD_VIEWS
from tests.support import make_dataframe, simulate_cluster


@pytest.fixture(scope="module")
def health(spark, awkward_data):
    return materialize(account_health(spark, awkward_data))


@pytest.fixture(scope="module")
def views(spark, awkward_data):
    return Extracts(spark, awkward_data).read(DASHBOARD_VIEWS)


def get_summary_lines(spark, *accounts) -> list[str]:
    schema = """view_name string, arr bigint, health_score double, churn_risk_band string,
                 active_users_30d bigint, payment_status string"""
    accounts_df = spark.createDataFrame(
        [("view", *account) for account in accounts], schema
    )
    views_df = make_dataframe(spark, DASHBOARD_VIEWS, {"view_name": "view"})
    return (
        dashboard.executive_summary(accounts_df, views_df).first().summary.split("  \n")
    )


def test_health_table_is_ranked_by_ascending_score(spark, health):
    with simulate_cluster(spark):
        rows = reports.rank_by_health_score(health).collect()
    sort_keys = [(row.health_score, row.account_id) for row in rows]
    assert sort_keys == sorted(sort_keys)
    assert [row.position for row in rows] == [
        sort_keys.index(key) + 1 for key in sort_keys
    ]


def test_account_overview_is_sorted_by_view_and_ascending_score(spark, health, views):
    with simulate_cluster(spark):
        rows = dashboard.account_overview(
            dashboard.apply_views(health, views)
        ).collect()
    sort_keys = [(row.view_name, float(row.health_score)) for row in rows]
    assert sort_keys == sorted(sort_keys)
    assert {"$-1,250", "$5,000,000,000", None} <= {row.arr for row in rows}


def test_summary_uses_singular_forms_and_rounds_half_to_even(spark):
    high_risk_account = (1_000_000, 10.0, "High", 0, "Failed")
    assert get_summary_lines(
        spark, high_risk_account, *[(None, 56.0, "Medium", 3, None)] * 7
    ) == [
        "**8 accounts** with **$1,000,000** in ARR are in scope.",
        "Average health score is **50.2 / 100**.",
        "**1 accounts** (12%) are High Risk, representing **$1,000,000** in ARR exposure.",
        "**1 account** had zero product activity in the last 30 days.",
        "**1 account** has an overdue or failed payment.",
    ]


def test_summary_handles_low_risk_and_empty_views(spark):
    low_risk_lines = get_summary_lines(spark, (5, 90.0, "Low", 1, "Current"))
    assert low_risk_lines[2:] == [
        "No accounts are currently flagged as High Risk in this view."
    ]
    assert get_summary_lines(spark) == ["No accounts match the current filters."]
