"""Dashboard datasets: filters, KPIs, summary text, tables and charts.

Accounts can be filtered in two ways. `filter_accounts` applies a single ad hoc set of filters;
`apply_views` applies a table of saved views in one pass and labels the rows with `view_name`.
The panels take labelled rows, so all views share each shuffle.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.config import PLAN_TIERS, RISK_BANDS
from keelwatch.functions.numbers import fixed_point_mean, ratio_or_zero, sum_or_zero
from keelwatch.functions.rules import IS_AT_RISK, IS_BAD_PAYMENT, IS_HIGH_RISK
from keelwatch.functions.sql import sql_list, sql_literal, map_lookup, aliased_exprs
from keelwatch.operators.joins import broadcast_if_small
from keelwatch.operators.ranking import (
    asc_nulls_last,
    first_per_key,
    with_preceding_sum,
)
from keelwatch.operators.reports import DISPLAYED_COLUMNS
from keelwatch.operators.signals import drop_null_account_ids
from keelwatch.runtime import single_row

# Maps each account column to the saved-view column that lists its allowed values.
_VIEW_FILTER_COLUMNS = {
    "segment": "segments",
    "plan_tier": "plans",
    "region": "regions",
}

_ALL_BANDS = f"array({sql_list(RISK_BANDS)})"

_KPI_EXPRESSIONS = {
    "account_count": "count(*)",
    "total_arr": sum_or_zero("arr"),
    "avg_health_score": "zeroifnull(avg(health_score))",
    "pct_high_risk": ratio_or_zero(f"100 * count_if({IS_HIGH_RISK})", "count(*)"),
    "arr_at_risk": sum_or_zero("arr", where=IS_AT_RISK),
}

# Coloured circle emoji shown before each risk band name.
_BADGES = {"High": "🔴", "Medium": "🟡", "Low": "🟢"}
_DEFAULT_BADGE = "⚪"

# Executive summary sentences, as (SQL condition, Markdown template, *argument columns).
_SUMMARY_TEMPLATES = (
    (
        "true",
        "**%s accounts** with **$%s** in ARR are in scope.",
        "account_count",
        "revenue",
    ),
    ("true", "Average health score is **%s / 100**.", "score"),
    (
        "high_risk > 0",
        "**%s accounts** (%s%%) are High Risk, representing **$%s** in ARR exposure.",
        "high_risk",
        "share",
        "exposure",
    ),
    ("idle = 1", "**1 account** had zero product activity in the last 30 days."),
    (
        "idle > 1",
        "**%s accounts** had zero product activity in the last 30 days.",
        "idle",
    ),
    ("unpaid = 1", "**1 account** has an overdue or failed payment."),
    ("unpaid > 1", "**%s accounts** have an overdue or failed payment.", "unpaid"),
    ("high_risk = 0", "No accounts are currently flagged as High Risk in this view."),
)
_NO_MATCH_MESSAGE = "No accounts match the current filters."
_LINE_BREAK = "  \n"


def filter_accounts(
    health: DataFrame,
    segments: Collection[str] | None = None,
    plans: Collection[str] | None = None,
    regions: Collection[str] | None = None,
    risk_bands: Collection[str] | None = None,
) -> DataFrame:
    """Keep the rows that match all four filters. A filter that is None or empty is ignored."""
    filters = zip(
        (*_VIEW_FILTER_COLUMNS, "churn_risk_band"),
        (segments, plans, regions, risk_bands),
    )
    for column, allowed_values in filters:
        if allowed_values:
            health = health.filter(F.col(column).isin(*allowed_values))
    return health


def apply_views(health: DataFrame, views: DataFrame) -> DataFrame:
    """Return each health row once per matching saved view, with `view_name` and `selected_account`.

    Views are exploded to one row per allowed risk band, which serves as the join key; the other
    filters are evaluated in the join condition. The views are broadcast if their measured size is
    small; otherwise Spark shuffles by band and splits the skewed partitions.
    """
    bands_expr = f"if(size(risk_bands) > 0, array_distinct(risk_bands), {_ALL_BANDS})"
    views_by_band = views.selectExpr("*", f"explode({bands_expr}) AS churn_risk_band")
    filter_condition = " AND ".join(
        f"({filter_col} IS NULL OR size({filter_col}) = 0 OR array_contains({filter_col}, {column}))"
        for column, filter_col in _VIEW_FILTER_COLUMNS.items()
    )
    matches = health.join(broadcast_if_small(views_by_band), "churn_risk_band").filter(
        filter_condition
    )
    return matches.selectExpr("view_name", "selected_account", *health.columns)


def with_view_columns(
    filtered: DataFrame, view_name: str, selected_account: str | None = None
) -> DataFrame:
    """Add the saved-view columns to the output of `filter_accounts` so any panel can use it."""
    view_cols = aliased_exprs(
        view_name=sql_literal(view_name),
        selected_account=f"string({sql_literal(selected_account)})",
    )
    return filtered.select(*view_cols, "*")


def filter_options(accounts: DataFrame) -> DataFrame:
    """Return each filter's options in display order: distinct values and the fixed risk bands."""
    distinct_values = (
        drop_null_account_ids(accounts)
        .unpivot([], list(_VIEW_FILTER_COLUMNS), "dimension", "value")
        .filter("value IS NOT NULL")
        .distinct()
    )
    bands = single_row(accounts.sparkSession).selectExpr(
        "'churn_risk_band' AS dimension",
        f"posexplode({_ALL_BANDS}) AS (earlier, value)",
    )
    return (
        with_preceding_sum(distinct_values, "earlier", ["value"], per=["dimension"])
        .unionByName(bands)
        .selectExpr("dimension", "value", "CAST(earlier + 1 AS INT) AS position")
    )


def _left_join_to_views(metrics: DataFrame, views: DataFrame) -> DataFrame:
    return views.select("view_name").join(metrics, "view_name", "left")


def filtered_kpis(health: DataFrame) -> DataFrame:
    """Aggregate filtered accounts into one row of unrounded KPIs, all 0 for empty input."""
    return health.agg(*aliased_exprs(**_KPI_EXPRESSIONS))


def view_kpis(view_accounts: DataFrame, views: DataFrame) -> DataFrame:
    """Compute the KPIs for each saved view, all 0 for a view with no matching accounts."""
    kpis = view_accounts.groupBy("view_name").agg(*aliased_exprs(**_KPI_EXPRESSIONS))
    return _left_join_to_views(kpis, views).fillna(0)


def executive_summary(view_accounts: DataFrame, views: DataFrame) -> DataFrame:
    """Build a Markdown summary for each saved view, omitting sentences that do not apply."""
    metric_aggs = aliased_exprs(
        **_KPI_EXPRESSIONS,
        mean_score=fixed_point_mean("health_score", 1, half_even=True),
        high_risk=f"count_if({IS_HIGH_RISK})",
        idle="count_if(active_users_30d = 0)",
        unpaid=f"count_if({IS_BAD_PAYMENT})",
    )
    formatted_cols = aliased_exprs(
        revenue="format_number(total_arr, 0)",
        exposure="format_number(arr_at_risk, 0)",
        score="format_number(mean_score, 1)",
        share="int(bround(pct_high_risk))",
    )
    sentence_exprs = ", ".join(
        f"if({condition}, format_string({', '.join([sql_literal(template), *arguments])}), NULL)"
        for condition, template, *arguments in _SUMMARY_TEMPLATES
    )
    summaries = (
        view_accounts.groupBy("view_name")
        .agg(*metric_aggs)
        .select("*", *formatted_cols)
        .selectExpr(
            "view_name",
            f"concat_ws({sql_literal(_LINE_BREAK)}, {sentence_exprs}) AS summary",
        )
    )
    return _left_join_to_views(summaries, views).fillna({"summary": _NO_MATCH_MESSAGE})


def account_overview(view_accounts: DataFrame) -> DataFrame:
    """Return each view's formatted account table, lowest health score first."""
    badge = map_lookup("churn_risk_band", _BADGES, _DEFAULT_BADGE)
    return view_accounts.orderBy("view_name", "health_score", "account_id").selectExpr(
        "view_name",
        "account_name AS account",
        "segment",
        "plan_tier AS plan",
        "region",
        "concat('$', format_number(arr, 0)) AS arr",
        "format_number(health_score, 1) AS health_score",
        f"concat({badge}, ' ', churn_risk_band) AS churn_risk",
        "active_users_30d",
        "days_to_renewal",
        "risk_reason AS primary_risk_reason",
    )


def account_detail(view_accounts: DataFrame) -> DataFrame:
    """Return each view's lowest-scoring row, restricted to its `selected_account` if set."""
    candidates = view_accounts.filter(
        "selected_account IS NULL OR selected_account = account_name"
    )
    sort_order = asc_nulls_last(*dict.fromkeys(["health_score", *DISPLAYED_COLUMNS]))
    return first_per_key(candidates, ["view_name"], sort_order).select(
        "view_name", *DISPLAYED_COLUMNS
    )


def health_vs_arr(view_accounts: DataFrame) -> DataFrame:
    """Return the data points for each view's chart of health score against ARR."""
    return view_accounts.select(
        "view_name",
        "account_id",
        "account_name",
        *_VIEW_FILTER_COLUMNS,
        "arr",
        "health_score",
        "churn_risk_band",
    )


def segment_band_counts(view_accounts: DataFrame) -> DataFrame:
    """Count accounts by segment and band for each view's stacked chart, largest segment ranked first."""
    segment_window = Window.partitionBy("view_name", "segment")
    rank_window = Window.partitionBy("view_name").orderBy(
        F.desc("segment_total"), "segment"
    )
    return (
        view_accounts.filter("segment IS NOT NULL")
        .groupBy("view_name", "segment", "churn_risk_band")
        .agg(F.count("*").alias("accounts"))
        .withColumn("segment_total", F.sum("accounts").over(segment_window))
        .withColumn("segment_position", F.dense_rank().over(rank_window))
    )


def plan_band_arr(view_accounts: DataFrame) -> DataFrame:
    """Sum each view's at-risk ARR by plan and band. Unrecognized plans are positioned last."""
    plan_positions = {
        plan: position for position, plan in enumerate(PLAN_TIERS, start=1)
    }
    return (
        view_accounts.filter(f"{IS_AT_RISK} AND plan_tier IS NOT NULL")
        .groupBy("view_name", "plan_tier", "churn_risk_band")
        .agg(*aliased_exprs(arr=sum_or_zero("arr")))
        .selectExpr(
            "*",
            f"{map_lookup('plan_tier', plan_positions, len(plan_positions) + 1)} AS plan_position",
        )
    )
