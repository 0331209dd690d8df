"""Evaluation metrics, feature importances and coefficients for the churn models."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.churn.features import LABEL_COL
from keelwatch.churn.models import ChurnModel, ForestModel, LogisticModel
from keelwatch.functions.numbers import ratio_or_zero
from keelwatch.functions.sql import aliased_exprs
from keelwatch.operators.joins import union_by_name
from keelwatch.operators.ranking import with_position, with_preceding_sum
from keelwatch.runtime import single_row

# Exact ROC AUC from one row per distinct score, avoiding a pairwise join. Each score's `positives`
# rank above the negatives with lower scores (`beaten`) and tie with negatives at the same score.
ROC_AUC_EXPR = """try_divide(sum(positives * (beaten + negatives / 2)),
                               double(sum(positives)) * sum(negatives))"""

_CLASS_NAMES = {0: "Not Churn", 1: "Churn"}
_METRIC_EXPRS = {
    "precision_score": ratio_or_zero("correct", "predicted"),
    "recall_score": ratio_or_zero("correct", "support"),
    "f1_score": ratio_or_zero("2 * correct", "predicted + support"),
}


def score_with_models(models: Mapping[str, ChurnModel], df: DataFrame) -> DataFrame:
    """Score `df` with each model and return the model name, label, probability and prediction."""
    return union_by_name(
        model.score(df).select(
            F.lit(name).alias("model"), LABEL_COL, "probability", "prediction"
        )
        for name, model in models.items()
    )


def classification_report(scored_df: DataFrame) -> DataFrame:
    """Compute each model's per-class precision, recall and F1, macro and weighted averages, and accuracy."""
    class_counts_sql = ", ".join(
        f"""struct('{name}' AS line, count_if({LABEL_COL} = {value}) AS support,
                   count_if(prediction = {value}) AS predicted,
                   count_if({LABEL_COL} = {value} AND prediction = {value}) AS correct)"""
        for value, name in _CLASS_NAMES.items()
    )
    class_metrics_df = (
        scored_df.groupBy("model")
        .agg(F.expr(f"array({class_counts_sql}) AS tallies"))
        .select("model", F.inline("tallies"))
        .select("*", *aliased_exprs(**_METRIC_EXPRS))
    )
    summary_templates = {
        "accuracy": "sum(correct) / sum(support)",
        "macro avg": "avg({score})",
        "weighted avg": "sum({score} * support) / sum(support)",
    }
    summary_structs = (
        F.struct(
            *aliased_exprs(
                line=f"'{line}'",
                **{name: template.format(score=name) for name in _METRIC_EXPRS},
            )
        )
        for line, template in summary_templates.items()
    )
    summary_df = (
        class_metrics_df.groupBy("model")
        .agg(
            F.array(*summary_structs).alias("lines"), F.sum("support").alias("support")
        )
        .select("model", F.inline("lines"), "support")
    )
    return class_metrics_df.select(*summary_df.columns).unionByName(summary_df)


def compute_roc_auc(scored_df: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC per model. The AUC is null unless both classes are present."""
    score_counts_df = scored_df.groupBy("model", "probability").agg(
        *aliased_exprs(
            positives=f"count_if({LABEL_COL} = 1)",
            negatives=f"count_if({LABEL_COL} = 0)",
        )
    )
    return (
        with_preceding_sum(
            score_counts_df, "beaten", ["probability"], "negatives", per=["model"]
        )
        .groupBy("model")
        .agg(
            *aliased_exprs(
                positives="sum(positives)", negatives="sum(negatives)", auc=ROC_AUC_EXPR
            )
        )
    )


def get_feature_importances(spark: SparkSession, model: ForestModel) -> DataFrame:
    """Return the random forest's impurity-based feature importances, ranked in descending order."""
    importances_df = _dict_to_df(spark, model.importances, "feature", "importance")
    return with_position(importances_df, [F.desc("importance"), F.asc("feature")])


def get_logistic_coefficients(spark: SparkSession, model: LogisticModel) -> DataFrame:
    """Return the standardized coefficient and odds ratio of each term, including the intercept."""
    terms = {**model.coefficients, "intercept": model.intercept}
    coefficients_df = _dict_to_df(spark, terms, "term", "coefficient")
    return coefficients_df.withColumn("odds_ratio", F.exp("coefficient"))


def _dict_to_df(
    spark: SparkSession, values: Mapping[str, float], *columns: str
) -> DataFrame:
    map_col = F.map_from_arrays(F.lit(list(values)), F.lit(list(values.values())))
    return single_row(spark).select(F.explode(map_col).alias(*columns))
