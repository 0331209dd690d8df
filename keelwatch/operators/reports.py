"""Portfolio reports and work lists built from the account health table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.config import RISK_BANDS
from keelwatch.functions.numbers import fixed_point_mean, sum_or_zero
from keelwatch.functions.rules import IS_AT_RISK, IS_HIGH_RISK
from keelwatch.functions.sql import case_when, aliased_exprs
from keelwatch.operators.joins import skew_safe_join, full_outer_join_all
from keelwatch.operators.ranking import (
    asc_nulls_last,
    first_per_key,
    count_preceding_rows,
    top_k_per_key,
    top_k_rows,
    with_position,
)
from keelwatch.operators.scoring import HEALTH_COLUMNS, VERDICT_COLUMNS
from keelwatch.runtime import materialize

DISPLAYED_COLUMNS = tuple(name for name in HEALTH_COLUMNS if name != "tenure_days")

# Inclusive upper bound on days to renewal for each horizon.
_RENEWAL_HORIZONS = {"past due": -1, "0-30": 30, "31-60": 60, "61-90": 90}

_MEAN_SCORE = fixed_point_mean("health_score", 1)
_MEAN_CSAT = fixed_point_mean("avg_csat_30d", 2)
_ARR_AT_RISK = f"sum(if({IS_AT_RISK}, arr, 0))"


def exec_kpis(health: DataFrame) -> DataFrame:
    """Return one row of KPIs for all accounts. CSAT is the mean of the per-account means."""
    metrics = aliased_exprs(
        total_accounts="count(*)",
        total_arr="sum(arr)",
        avg_health_score=_MEAN_SCORE,
        pct_high_risk=f"round(try_divide(100 * count_if({IS_HIGH_RISK}), count(*)), 1)",
        net_revenue_at_risk=_ARR_AT_RISK,
        avg_csat=_MEAN_CSAT,
        avg_active_users_30d="round(avg(active_users_30d), 1)",
    )
    return health.agg(*metrics)


def risk_segments(health: DataFrame) -> DataFrame:
    """Aggregate account counts, risk bands and ARR at risk by segment, plan and region."""
    band_counts = {
        f"{band.lower()}_risk_count": f"count_if(churn_risk_band = '{band}')"
        for band in RISK_BANDS
    }
    metrics = aliased_exprs(
        account_count="count(*)",
        total_arr="sum(arr)",
        avg_health_score=_MEAN_SCORE,
        **band_counts,
        arr_at_risk=_ARR_AT_RISK,
    )
    return health.groupBy("segment", "plan_tier", "region").agg(*metrics)


def band_distribution(health: DataFrame) -> DataFrame:
    """Aggregate accounts, score, ARR and CSAT by risk band, ranked by ascending mean score."""
    metrics = aliased_exprs(
        accounts="count(*)",
        avg_score=_MEAN_SCORE,
        total_arr="sum(arr)",
        avg_csat=_MEAN_CSAT,
    )
    bands = health.groupBy("churn_risk_band").agg(*metrics)
    return with_position(bands, asc_nulls_last("avg_score", "churn_risk_band"))


def segment_risk_arr(health: DataFrame) -> DataFrame:
    """Rank segments by high-risk ARR, which is null for a segment that has none."""
    metrics = aliased_exprs(
        high_risk_arr=f"sum(arr) FILTER (WHERE {IS_HIGH_RISK})",
        medium_risk_arr="sum(arr) FILTER (WHERE churn_risk_band = 'Medium')",
        avg_health_score=_MEAN_SCORE,
    )
    segments = health.groupBy("segment").agg(*metrics)
    return with_position(
        segments, [F.desc_nulls_last("high_risk_arr"), *asc_nulls_last("segment")]
    )


def plan_arr_at_risk(health: DataFrame) -> DataFrame:
    """Rank plans by the ARR of their high- and medium-risk accounts."""
    metrics = aliased_exprs(arr_at_risk="sum(arr)", accounts="count(*)")
    plans = health.filter(IS_AT_RISK).groupBy("plan_tier").agg(*metrics)
    return with_position(
        plans, [F.desc_nulls_last("arr_at_risk"), *asc_nulls_last("plan_tier")]
    )


def renewal_outlook(health: DataFrame) -> DataFrame:
    """Aggregate ARR due for renewal, and the portion at risk, by horizon and segment."""
    horizon_cases = [
        (f"days_to_renewal <= {max_days}", name)
        for name, max_days in _RENEWAL_HORIZONS.items()
    ]
    horizon_expr = case_when(
        [*horizon_cases, ("days_to_renewal IS NULL", "unknown")], "later"
    )
    metrics = aliased_exprs(
        accounts="count(*)",
        high_risk_accounts=f"count_if({IS_HIGH_RISK})",
        renewing_arr=sum_or_zero("arr"),
        high_risk_arr=sum_or_zero("arr", where=IS_HIGH_RISK),
        arr_at_risk=sum_or_zero("arr", where=IS_AT_RISK),
    )
    return health.groupBy(*aliased_exprs(horizon=horizon_expr), "segment").agg(*metrics)


def top_high_risk_accounts(health: DataFrame, k: int = 20) -> DataFrame:
    """Return the top `k` high-risk rows by ARR, with their risk reason and next best action."""
    columns = ("account_id", "account_name", "segment", "arr", *VERDICT_COLUMNS)
    return top_k_rows(health.filter(IS_HIGH_RISK).select(*columns), "arr", k)


def csm_call_list(health: DataFrame, k: int = 20) -> DataFrame:
    """Return the top `k` distinct at-risk accounts by ARR for each customer success manager."""
    score_column, *detail_columns = VERDICT_COLUMNS
    order_by = [
        F.desc_nulls_last("arr"),
        *asc_nulls_last(score_column, "account_id", *detail_columns),
    ]
    # Filter after deduplicating so that Spark does not recompute each score in the predicate.
    deduplicated = first_per_key(
        health, ["csm_name", "account_id"], [F.expr(IS_AT_RISK).desc(), *order_by]
    )
    return top_k_per_key(
        deduplicated.filter(IS_AT_RISK), ["csm_name"], order_by, k
    ).select("csm_name", "position", "account_id", "arr", *VERDICT_COLUMNS)


def call_list_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two `csm_call_list` snapshots, marking each entry as added, dropped or kept."""
    join_keys = ["csm_name", "account_id"]
    value_columns = ["position", "health_score", "churn_risk_band"]
    old_columns = ["old_position", "old_health_score", "old_band"]
    new_columns = ["new_position", "new_health_score", "new_band", "new_risk_reason"]
    snapshots = [
        old.select(*join_keys, *value_columns).toDF(*join_keys, *old_columns),
        new.select(*join_keys, *value_columns, "risk_reason").toDF(
            *join_keys, *new_columns
        ),
    ]
    change_cases = [
        ("old_position IS NULL", "added"),
        ("new_position IS NULL", "dropped"),
    ]
    change_expr = f"{case_when(change_cases, 'kept')} AS list_change"
    return full_outer_join_all(snapshots, join_keys).selectExpr(
        *join_keys, change_expr, *old_columns, *new_columns
    )


def rank_by_health_score(health: DataFrame) -> DataFrame:
    """Sort all rows by health score and account id; rows tied on both share a `position`."""
    # Break ties by source partition id so the final sort can split a large group of duplicates.
    df = materialize(
        health.select(*DISPLAYED_COLUMNS, F.spark_partition_id().alias("origin"))
    )
    sort_keys = ["health_score", "account_id"]
    return (
        skew_safe_join(df, count_preceding_rows(df, "worse_rows", sort_keys), sort_keys)
        .orderBy("worse_rows", "origin")
        .select((F.col("worse_rows") + 1).alias("position"), *DISPLAYED_COLUMNS)
    )


def priority_accounts(health: DataFrame, share: float = 0.25) -> DataFrame:
    """Return rows in both the top `share` by ARR and the bottom `share` by score, using exact ranks."""
    columns = (
        "account_id",
        "account_name",
        "segment",
        "arr",
        "health_score",
        "churn_risk_band",
    )
    df = materialize(health.filter("arr IS NOT NULL").select(*columns))
    rank_cutoff = df.count() * share
    arr_ranks = count_preceding_rows(df, "richer_rows", ["arr"], descending=True)
    # Scores have one decimal place, so this unpartitioned window covers at most 1001 rows.
    score_window = Window.orderBy("health_score").rowsBetween(
        Window.unboundedPreceding, -1
    )
    lower_score_count = F.zeroifnull(F.sum("count").over(score_window)).alias(
        "weaker_rows"
    )
    score_ranks = (
        df.groupBy("health_score").count().select("health_score", lower_score_count)
    )
    low_scoring = skew_safe_join(
        df,
        score_ranks.filter(F.col("weaker_rows") < rank_cutoff),
        ["health_score"],
        "inner",
    )
    prioritized = skew_safe_join(
        low_scoring,
        arr_ranks.filter(F.col("richer_rows") < rank_cutoff),
        ["arr"],
        "inner",
    )
    return prioritized.select(*columns, "richer_rows", "weaker_rows")
