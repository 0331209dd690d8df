"""Churn models trained on the rule-based label and on actual renewal outcomes."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from keelwatch.churn import (
    evaluation,
    features,
    models,
    predictions,
    renewals,
    split,
    weights,
)
from keelwatch.config import DEFAULT_AS_OF
from keelwatch.operators import feed, scoring
from keelwatch.operators.signals import derive_signals
from keelwatch.plans import predictions as prediction_jobs
from keelwatch.plans.catch_up import raw_tables_as_of
from keelwatch.queries.scores import account_health, account_sub_scores
from keelwatch.runtime import materialize
from keelwatch.sources.extracts import Extracts
from keelwatch.sources.schemas import (
    DAILY_PREDICTIONS,
    EVENT_FEED,
    RENEWAL_OUTCOMES,
    RISK_PREDICTIONS,
    SUBSCRIPTION_CHANGES,
)
from keelwatch.sources.warehouse import Warehouse

_SPLIT_COLUMNS = ("account_id", features.LABEL_COL, "split")


def _split_features(spark: SparkSession, folder: str, as_of: date) -> DataFrame:
    return split.stratified_split(churn_features(spark, folder, as_of))


def _score_test_set(spark: SparkSession, folder: str, as_of: date) -> DataFrame:
    dataset = _split_features(spark, folder, as_of)
    fitted_models = models.fit_churn_models(split.get_train_rows(dataset))
    return evaluation.score_with_models(fitted_models, split.get_test_rows(dataset))


def _forest_predictions(spark: SparkSession, folder: str, as_of: date) -> DataFrame:
    health = materialize(account_health(spark, folder, as_of))
    dataset = split.stratified_split(features.build_churn_features(health))
    return predictions.predict_churn_risk(
        health, models.fit_forest(split.get_train_rows(dataset))
    )


def _read_renewal_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return Extracts(spark, folder).read(RENEWAL_OUTCOMES)


def churn_features(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build 12 numeric features and a churn label derived from the rule-based risk band."""
    return features.build_churn_features(account_health(spark, folder, as_of))


def label_distribution(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the churn rate, train/test class counts and balanced class weights."""
    return split.compute_label_distribution(churn_features(spark, folder, as_of))


def stratified_split(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Split accounts 75/25 into training and test sets, stratified by churn label."""
    return _split_features(spark, folder, as_of).select(*_SPLIT_COLUMNS)


def standardize_features(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Standardize the features using statistics from the training set only."""
    dataset = _split_features(spark, folder, as_of)
    scaled = models.standardize(dataset, split.get_train_rows(dataset))
    return scaled.select(*_SPLIT_COLUMNS, *features.FEATURE_COLS)


def fit_logistic(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Fit a class-balanced logistic regression and score the training and test sets."""
    dataset = _split_features(spark, folder, as_of)
    model = models.fit_logistic(split.get_train_rows(dataset))
    return model.score(dataset).select(*_SPLIT_COLUMNS, "probability", "prediction")


def fit_forest(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Fit a class-balanced random forest and score the training and test sets."""
    dataset = _split_features(spark, folder, as_of)
    model = models.fit_forest(split.get_train_rows(dataset))
    return model.score(dataset).select(*_SPLIT_COLUMNS, "probability", "prediction")


def classification_report(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute precision, recall and F1 for both models on the test set."""
    return evaluation.classification_report(_score_test_set(spark, folder, as_of))


def roc_auc(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Compute each model's ROC AUC on the test set."""
    return evaluation.compute_roc_auc(_score_test_set(spark, folder, as_of))


def feature_importance(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Rank features by random forest feature importance."""
    forest = models.fit_forest(
        split.get_train_rows(_split_features(spark, folder, as_of))
    )
    return evaluation.get_feature_importances(spark, forest)


def logistic_coefficients(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the feature coefficients of a logistic regression fitted on all accounts."""
    logistic = models.fit_logistic(materialize(churn_features(spark, folder, as_of)))
    return evaluation.get_logistic_coefficients(spark, logistic)


def risk_predictions(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Train and evaluate both models, and return the stored random forest predictions."""
    warehouse = Warehouse.scratch(spark)
    prediction_jobs.publish_predictions(account_health(spark, folder, as_of), warehouse)
    return warehouse.read(RISK_PREDICTIONS)


def score_with_stored_model(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Train and save a random forest at `as_of`, then reuse it for that date and a week later."""
    extracts = Extracts(spark, folder)
    warehouse = Warehouse.scratch(spark)
    health = materialize(account_health(spark, folder, as_of))
    prediction_jobs.train_and_store(health, warehouse, as_of)
    prediction_jobs.score_with_stored_model(health, warehouse, as_of)

    raw = extracts.raw_tables()
    next_week = as_of + timedelta(weeks=1)
    parsed = materialize(feed.parse_messages(extracts.read(EVENT_FEED)))
    new_events = feed.new_events(
        parsed, raw.events, first_night=as_of + timedelta(days=1)
    )
    signals = derive_signals(
        raw_tables_as_of(
            next_week, raw, new_events, extracts.read(SUBSCRIPTION_CHANGES)
        ),
        next_week,
    )
    prediction_jobs.score_with_stored_model(
        scoring.account_health(signals), warehouse, next_week
    )
    return warehouse.read(DAILY_PREDICTIONS)


def risk_agreement(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare the random forest's predicted risk bands with the rule-based bands."""
    return predictions.compute_risk_agreement(_forest_predictions(spark, folder, as_of))


def top_predicted_churn(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the 20 accounts with the highest random forest churn probability."""
    return predictions.get_top_churn_predictions(
        _forest_predictions(spark, folder, as_of)
    )


def renewal_backtest(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Backtest the rule-based score and risk band against actual renewal outcomes, by quarter."""
    health = account_health(spark, folder, as_of)
    return renewals.backtest_renewals(health, _read_renewal_outcomes(spark, folder))


def churn_by_score(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the actual churn rate per 10-point score bucket, for tuning band thresholds."""
    return renewals.compute_churn_by_score_bucket(
        account_health(spark, folder, as_of), _read_renewal_outcomes(spark, folder)
    )


def fit_renewal_outcomes(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Fit a model on actual renewal outcomes and predict each account's churn probability."""
    health = account_health(spark, folder, as_of)
    scored = renewals.score_renewals(health, _read_renewal_outcomes(spark, folder))
    return scored.select("account_id", renewals.OUTCOME_COL, "split", "probability")


def expected_churn_arr(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Forecast churned ARR by renewal quarter for accounts with no renewal outcome yet."""
    health = account_health(spark, folder, as_of)
    scored = renewals.score_renewals(health, _read_renewal_outcomes(spark, folder))
    return renewals.forecast_churn_arr(scored, as_of)


def fit_score_weights(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Fit the four sub-score weights to actual renewal outcomes."""
    sub_scores = account_sub_scores(spark, folder, as_of)
    return weights.fit_score_weights(sub_scores, _read_renewal_outcomes(spark, folder))
