"""Training and scoring for the logistic regression and random forest churn models."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.churn.features import FEATURE_COLS, LABEL_COL
from keelwatch.churn.newton import minimise_log_loss
from keelwatch.churn.split import RANDOM_KEY_COL
from keelwatch.config import DEFAULT_SEED
from keelwatch.errors import InsufficientTrainingDataError, UnusableModelError
from keelwatch.functions.sql import sql_literal, map_lookup, aliased_exprs
from keelwatch.runtime import run_concurrently

# Weights are rounded to multiples of this value so floating-point sums are exact in any order.
_WEIGHT_PRECISION = 2**-20

# Default number of partitions for the random forest's training data.
FOREST_PARTITIONS = 16

_PREDICTION_EXPR = "int(probability > 0.5) AS prediction"


@dataclass(frozen=True)
class TrainingSummary:
    """Label counts and feature statistics of the training set, computed in a single pass."""

    label_counts: Mapping[int, int]
    means: Mapping[str, float]
    deviations: Mapping[str, float]

    @property
    def rows(self) -> int:
        """The number of training rows."""
        return sum(self.label_counts.values())

    @property
    def class_weights(self) -> dict[int, float]:
        """Balanced class weights, under which each class's total weight is half the row count."""
        return {
            label: self.rows / (2 * count) for label, count in self.label_counts.items()
        }

    @property
    def z_scores(self) -> dict[str, str]:
        """SQL expressions that standardize each feature by its training mean and standard deviation."""
        return {
            name: f"(({name} - {sql_literal(mean)}) / {sql_literal(self.deviations[name])})"
            for name, mean in self.means.items()
        }


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model trained on standardized features."""

    coefficients: Mapping[str, float]
    intercept: float
    training: TrainingSummary

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the churn `probability` and a `prediction` that is 1 when it exceeds 0.5."""
        z_scores = self.training.z_scores
        terms = [
            f"{sql_literal(coef)} * {z_scores[name]}"
            for name, coef in self.coefficients.items()
        ]
        margin = " + ".join([sql_literal(self.intercept), *terms])
        scored_df = rows.selectExpr("*", f"1 / (1 + exp(-({margin}))) AS probability")
        return scored_df.selectExpr("*", _PREDICTION_EXPR)


@dataclass(frozen=True)
class ForestModel:
    """A random forest model trained on unscaled features."""

    classifier: RandomForestClassificationModel
    features: tuple[str, ...] = FEATURE_COLS

    @property
    def importances(self) -> dict[str, float]:
        """Feature importances, as the normalized mean decrease in impurity across trees."""
        return dict(
            zip(self.features, self.classifier.featureImportances.toArray().tolist())
        )

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the churn `probability` and a `prediction` that is 1 when it exceeds 0.5."""
        if missing_cols := [name for name in self.features if name not in rows.columns]:
            raise UnusableModelError(
                f"The rows lack the model's features: {', '.join(missing_cols)}"
            )
        probability = vector_to_array(F.col("probability"))[1].alias("probability")
        scored_df = self.classifier.transform(_assemble_features(rows, self.features))
        return scored_df.select(*rows.columns, probability).selectExpr(
            "*", _PREDICTION_EXPR
        )


ChurnModel = LogisticModel | ForestModel


def summarize_training_data(
    train: DataFrame, label: str = LABEL_COL
) -> TrainingSummary:
    """Compute label counts, feature means and population standard deviations.

    A constant feature uses its own value as the mean and a standard deviation of 1, so it scales
    to exactly 0. Raises `InsufficientTrainingDataError` if either class is missing.
    """
    means_sql = ", ".join(
        f"if(min({x}) = max({x}), min({x}), avg({x}))" for x in FEATURE_COLS
    )
    stddevs_sql = ", ".join(
        f"if(min({x}) = max({x}), 1, stddev_pop({x}))" for x in FEATURE_COLS
    )
    stats = train.selectExpr(
        f"array(count_if({label} = 0), count_if({label} = 1)) AS counts",
        f"array({means_sql}) AS means",
        f"array({stddevs_sql}) AS deviations",
    ).first()
    if not all(stats.counts):
        raise InsufficientTrainingDataError(
            f"Training needs rows of both labels; found {stats.counts}"
        )
    return TrainingSummary(
        dict(enumerate(stats.counts)),
        dict(zip(FEATURE_COLS, stats.means)),
        dict(zip(FEATURE_COLS, stats.deviations)),
    )


def standardize(rows: DataFrame, train: DataFrame) -> DataFrame:
    """Standardize the features in `rows` using statistics from `train` only."""
    z_scores = summarize_training_data(train).z_scores
    return rows.withColumns(
        {name: F.expr(z_score) for name, z_score in z_scores.items()}
    )


def fit_logistic(
    train: DataFrame, label: str = LABEL_COL, balanced: bool = True
) -> LogisticModel:
    """Fit an L2-regularized logistic regression on standardized features.

    Without `balanced` class weights, the probabilities are calibrated to the actual churn rate.
    """
    summary = summarize_training_data(train, label)
    weight = map_lookup(label, summary.class_weights) if balanced else "1D"
    scaled_df = train.select(
        *aliased_exprs(label=label, weight=weight, **summary.z_scores)
    )
    *coefficients, intercept = minimise_log_loss(scaled_df, FEATURE_COLS).tolist()
    return LogisticModel(dict(zip(FEATURE_COLS, coefficients)), intercept, summary)


def fit_forest(
    train: DataFrame, seed: int = DEFAULT_SEED, partitions: int = FOREST_PARTITIONS
) -> ForestModel:
    """Fit a class-balanced random forest on the unscaled features of a training split.

    Bootstrap samples depend on partitioning and row order, and near-tied splits on rounding.
    Repartitioning and sorting by the random key, with weights that sum exactly, makes training
    deterministic across clusters and after executor loss. Like the seed, `partitions` affects the
    result: set it to roughly the cluster's core count and keep it fixed when comparing runs.
    """
    summary = summarize_training_data(train)
    estimator = RandomForestClassifier(
        labelCol=LABEL_COL,
        weightCol="weight",
        numTrees=100,
        maxDepth=4,
        featureSubsetStrategy="3",
        seed=seed,
    )
    weight = (
        F.rint(F.expr(map_lookup(LABEL_COL, summary.class_weights)) / _WEIGHT_PRECISION)
        * _WEIGHT_PRECISION
    )
    partitioned_df = train.repartition(partitions, RANDOM_KEY_COL).sortWithinPartitions(
        RANDOM_KEY_COL
    )
    return ForestModel(
        estimator.fit(_assemble_features(partitioned_df).withColumn("weight", weight))
    )


def fit_churn_models(
    train: DataFrame,
    seed: int = DEFAULT_SEED,
    forest_partitions: int = FOREST_PARTITIONS,
) -> dict[str, ChurnModel]:
    """Fit the `logistic` and `forest` models concurrently."""
    fit_tasks = {
        "logistic": partial(fit_logistic, train),
        "forest": partial(fit_forest, train, seed, forest_partitions),
    }
    return dict(
        zip(fit_tasks, run_concurrently(train.sparkSession, fit_tasks.values()))
    )


def _assemble_features(
    rows: DataFrame, features: tuple[str, ...] = FEATURE_COLS
) -> DataFrame:
    return rows.withColumn("features", array_to_vector(F.array(*features)))
