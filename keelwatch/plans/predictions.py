"""Churn model jobs: train, evaluate, and publish predictions alongside the rule-based bands."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from keelwatch.churn import evaluation, models, predictions, split, storage
from keelwatch.churn.features import build_churn_features
from keelwatch.config import DEFAULT_SEED
from keelwatch.runtime import cached, materialize, run_concurrently
from keelwatch.sources import schemas
from keelwatch.sources.files import Location
from keelwatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingReport:
    """Metrics collected from a training run. Each section has at most a dozen rows."""

    labels: list[Row]
    classification: list[Row]
    roc: list[Row]
    importances: list[Row]
    agreement: list[Row]


def publish_predictions(
    health: DataFrame,
    warehouse: Warehouse,
    seed: int = DEFAULT_SEED,
    forest_partitions: int = models.FOREST_PARTITIONS,
) -> TrainingReport:
    """Train and evaluate both models, and overwrite the predictions with random forest scores."""
    health = materialize(health)
    split_df = split.stratified_split(build_churn_features(health), seed=seed)
    fitted_models = models.fit_churn_models(
        split.get_train_rows(split_df), seed, forest_partitions
    )
    test_predictions = materialize(
        evaluation.score_with_models(fitted_models, split.get_test_rows(split_df))
    )

    table = warehouse.table(schemas.RISK_PREDICTIONS)
    table.replace(predictions.predict_churn_risk(health, fitted_models["forest"]))

    sections = {
        "labels": split.compute_label_distribution(split_df),
        "classification": evaluation.classification_report(test_predictions),
        "roc": evaluation.compute_roc_auc(test_predictions),
        "importances": evaluation.get_feature_importances(
            warehouse.spark, fitted_models["forest"]
        ),
        "agreement": predictions.compute_risk_agreement(table.read()),
    }
    section_rows = run_concurrently(
        warehouse.spark, [section.collect for section in sections.values()]
    )
    for name, rows in zip(sections, section_rows):
        for row in rows:
            log.info("%s: %s", name, row.asDict())
    return TrainingReport(**dict(zip(sections, section_rows)))


def train_and_store(
    health: DataFrame,
    warehouse: Warehouse,
    as_of: date,
    seed: int = DEFAULT_SEED,
    forest_partitions: int = models.FOREST_PARTITIONS,
) -> None:
    """Train and save the random forest from `publish_predictions` on the `as_of` health table."""
    split_df = split.stratified_split(build_churn_features(health), seed=seed)
    forest = models.fit_forest(split.get_train_rows(split_df), seed, forest_partitions)
    storage.save_forest(forest, as_of, _model_folder(warehouse))


def score_with_stored_model(
    health: DataFrame, warehouse: Warehouse, as_of: date
) -> None:
    """Score with the saved model and overwrite only the `as_of` partition of daily predictions."""
    forest, trained_as_of = storage.load_forest(_model_folder(warehouse))
    log.info("Scoring %s with the model of %s", as_of, trained_as_of)
    scored_df = predictions.predict_churn_risk(health, forest).withColumn(
        "as_of_date", F.lit(as_of)
    )
    table = warehouse.table(schemas.DAILY_PREDICTIONS).open()
    with cached(scored_df.select(*table.spec.columns)) as cached_df:
        table.replace_partitions([str(as_of)], cached_df)


def _model_folder(warehouse: Warehouse) -> Location:
    return Location(warehouse.spark, warehouse.path("models", "churn_forest"))
