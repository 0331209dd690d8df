"""Churn predictions and their agreement with the rule-based risk bands."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keelwatch.churn.features import build_churn_features
from keelwatch.churn.models import ChurnModel
from keelwatch.config import RISK_BANDS
from keelwatch.functions.sql import case_when, aliased_exprs
from keelwatch.operators.ranking import top_k_rows

# Exclusive lower bound on the churn probability for each band.
_BAND_THRESHOLDS = {"High": 0.66, "Medium": 0.33, "Low": 0.0}

_ACCOUNT_COLUMNS = (
    "account_id",
    "account_name",
    "segment",
    "plan_tier",
    "arr",
    "health_score",
    "churn_risk_band",
)


def probability_band(probability: str) -> str:
    """Return SQL for the risk band: Low in (0, 0.33], Medium in (0.33, 0.66], High above, null at 0."""
    return case_when(
        (f"{probability} > {threshold}", band)
        for band, threshold in _BAND_THRESHOLDS.items()
    )


def predict_churn_risk(health_df: DataFrame, model: ChurnModel) -> DataFrame:
    """Predict each health row's churn probability and band, and flag agreement with the rule-based band."""
    features_df = build_churn_features(
        health_df, keep=[f"struct({', '.join(_ACCOUNT_COLUMNS)}) AS account"]
    )
    return (
        model.score(features_df)
        .selectExpr(
            "account.*",
            "bround(probability, 4) AS ml_churn_probability",
            f"{probability_band('probability')} AS ml_risk_band",
        )
        .selectExpr("*", "(churn_risk_band = ml_risk_band) IS TRUE AS risk_agreement")
    )


def compute_risk_agreement(predictions_df: DataFrame) -> DataFrame:
    """Compute predicted band counts and the agreement rate per rule-based band, plus an `All` total."""
    agg_exprs = aliased_exprs(
        accounts="count(*)",
        **{
            f"model_{band.lower()}": f"count_if(ml_risk_band = '{band}')"
            for band in RISK_BANDS
        },
        model_none="count_if(ml_risk_band IS NULL)",
        agreement_rate="avg(int(risk_agreement))",
    )
    band_and_total_expr = "explode(array(churn_risk_band, 'All')) AS churn_risk_band"
    exploded_df = predictions_df.selectExpr(
        band_and_total_expr, "ml_risk_band", "risk_agreement"
    )
    return exploded_df.groupBy("churn_risk_band").agg(*agg_exprs)


def get_top_churn_predictions(predictions_df: DataFrame, k: int = 20) -> DataFrame:
    """Return the `k` rows with the highest predicted churn probability."""
    columns = [name for name in _ACCOUNT_COLUMNS if name != "plan_tier"]
    selected_df = predictions_df.select(
        *columns, "ml_risk_band", "ml_churn_probability"
    )
    return top_k_rows(selected_df, "ml_churn_probability", k)
