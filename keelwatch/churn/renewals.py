"""Backtesting, calibrated churn scoring and revenue forecasting from actual renewal outcomes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.churn.evaluation import ROC_AUC_EXPR
from keelwatch.churn.features import FEATURE_COLS, build_churn_features
from keelwatch.churn.models import fit_logistic
from keelwatch.churn.split import RANDOM_KEY_COL, split_per_label, get_train_rows
from keelwatch.config import DEFAULT_SEED
from keelwatch.functions.numbers import ratio_or_zero
from keelwatch.functions.rules import IS_HIGH_RISK
from keelwatch.functions.sql import sql_literal, aliased_exprs
from keelwatch.operators.joins import skew_safe_join
from keelwatch.operators.ranking import first_per_key
from keelwatch.operators.signals import distinct_account_ids, drop_null_account_ids
from keelwatch.runtime import materialize

OUTCOME_COL = "outcome_label"


def get_latest_outcomes(decisions_df: DataFrame) -> DataFrame:
    """Return each account's latest non-null outcome as `outcome_label`: 1 if it churned, else 0."""
    decided_df = drop_null_account_ids(decisions_df).filter("churned IS NOT NULL")
    latest_df = first_per_key(
        decided_df, ["account_id"], [F.desc("decided_on"), F.desc("outcome_id")]
    )
    return latest_df.select(
        "account_id", "decided_on", F.col("churned").cast("int").alias(OUTCOME_COL)
    )


def _get_labeled_accounts(health_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return one row per account with an outcome, with its lowest score and whether any row is high risk."""
    worst_case_aggs = aliased_exprs(
        score="min(health_score)", flagged=f"any({IS_HIGH_RISK})"
    )
    return (
        health_df.groupBy("account_id")
        .agg(*worst_case_aggs)
        .join(get_latest_outcomes(decisions_df), "account_id")
    )


def backtest_renewals(health_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Compute the High band's precision and recall and the health score's AUC per decision quarter.

    Scores have one decimal place, so each quarter aggregates to at most 1001 rows before the window.
    """
    per_score_aggs = aliased_exprs(
        positives=f"count_if({OUTCOME_COL} = 1)",
        negatives=f"count_if({OUTCOME_COL} = 0)",
        flags="count_if(flagged)",
        caught=f"count_if(flagged AND {OUTCOME_COL} = 1)",
    )
    per_quarter_aggs = aliased_exprs(
        accounts="sum(positives + negatives)",
        churned_accounts="sum(positives)",
        flagged_accounts="sum(flags)",
        precision_score=ratio_or_zero("sum(caught)", "sum(flags)"),
        recall_score=ratio_or_zero("sum(caught)", "sum(positives)"),
        auc=ROC_AUC_EXPR,
    )
    higher_scores_window = (
        Window.partitionBy("quarter_start")
        .orderBy(F.desc("score"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _get_labeled_accounts(health_df, decisions_df)
        .groupBy(F.trunc("decided_on", "quarter").alias("quarter_start"), "score")
        .agg(*per_score_aggs)
        .withColumn(
            "beaten", F.zeroifnull(F.sum("negatives").over(higher_scores_window))
        )
        .groupBy("quarter_start")
        .agg(*per_quarter_aggs)
    )


def compute_churn_by_score_bucket(
    health_df: DataFrame, decisions_df: DataFrame, width: int = 10
) -> DataFrame:
    """Compute the actual churn rate per score bucket of `width` points, to help choose band thresholds.

    `precision_below` and `recall_below` are the metrics for a threshold at the bucket's upper bound.
    """
    buckets_df = (
        _get_labeled_accounts(health_df, decisions_df)
        .groupBy(*aliased_exprs(score_from=f"int(score / {width}) * {width}"))
        .agg(
            *aliased_exprs(accounts="count(*)", churned_accounts=f"sum({OUTCOME_COL})")
        )
    )
    cumulative_churned = "sum(churned_accounts) OVER (ORDER BY score_from)"
    rate_exprs = aliased_exprs(
        churn_rate="churned_accounts / accounts",
        precision_below=f"{cumulative_churned} / sum(accounts) OVER (ORDER BY score_from)",
        recall_below=ratio_or_zero(cumulative_churned, "sum(churned_accounts) OVER ()"),
    )
    upper_bound = (F.col("score_from") + width).alias("score_below")
    return buckets_df.select(
        "score_from", upper_bound, "accounts", "churned_accounts", *rate_exprs
    )


def score_renewals(
    health_df: DataFrame, decisions_df: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Train on actual renewal outcomes and score each health row with a calibrated churn `probability`.

    The split is by account rather than by row, so no test account leaks into training; accounts
    without an outcome are marked `unlabelled`. Training rows are deduplicated and features are
    log-transformed so that heavily duplicated or very large accounts do not dominate the fit.
    """
    passthrough_cols = ["account_id", "struct(arr, days_to_renewal) AS renewal"]
    log_features = {
        name: F.expr(f"signum({name}) * log1p(abs({name}))") for name in FEATURE_COLS
    }
    features_df = materialize(
        build_churn_features(health_df, passthrough_cols).withColumns(log_features)
    )
    outcomes_df = get_latest_outcomes(decisions_df).join(
        distinct_account_ids(features_df), "account_id"
    )
    split_df = split_per_label(
        outcomes_df.select("account_id", OUTCOME_COL), OUTCOME_COL, seed=seed
    ).drop(RANDOM_KEY_COL)
    dataset_df = materialize(
        skew_safe_join(features_df, split_df, ["account_id"]).fillna(
            {"split": "unlabelled"}
        )
    )
    model = fit_logistic(
        get_train_rows(dataset_df).distinct(), OUTCOME_COL, balanced=False
    )
    return model.score(dataset_df).select(
        "account_id", OUTCOME_COL, "split", "probability", "renewal.*"
    )


def forecast_churn_arr(scored_df: DataFrame, as_of: date) -> DataFrame:
    """Forecast churned accounts and lost ARR per renewal quarter for accounts without an outcome.

    `scored_df` is the output of `score_renewals` for the health table dated `as_of`.
    """
    quarter_expr = f"trunc(date_add({sql_literal(as_of)}, days_to_renewal), 'quarter')"
    forecast_aggs = aliased_exprs(
        accounts="count(*)",
        renewing_arr="sum(greatest(arr, 0))",
        expected_churners="sum(probability)",
        expected_lost_arr="sum(probability * greatest(arr, 0))",
    )
    return (
        scored_df.filter(f"{OUTCOME_COL} IS NULL")
        .groupBy(*aliased_exprs(quarter_start=quarter_expr))
        .agg(*forecast_aggs)
    )
