"""Tests for churn splits, models and metrics, using NumPy references and held-out data."""

from __future__ import annotations

import math
from dataclasses import replace
from itertools import product
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from keelwatch.churn import evaluation, models, predictions, renewals, split
from keelwatch.churn.features import FEATURE_COLS, LABEL_COL, build_churn_features
from keelwatch.churn.weights import minimise_on_simplex
from keelwatch.config import DEFAULT_AS_OF
from keelwatch.errors import InsufficientTrainingDataError, UnusableModelError
from keelwatch.functions.sql import map_lookup
from keelwatch.operators.scoring import SUB_SCORES
from keelwatch.plans.predictions import publish_predictions, score_with_stored_model
from keelwatch.queries import churn, scores
from keelwatch.runtime import materialize
from keelwatch.sources.extracts import Extracts
from keelwatch.sources.schemas import RENEWAL_OUTCOMES, RISK_PREDICTIONS
from tests.support import assert_same_rows, simulate_cluster

FEATURE_COLUMNS = list(FEATURE_COLS)


def pairwise_auc(y_true, y_score) -> float:
    y_true = np.asarray(y_true)
    y_score = np.asarray(y_score)
    differences = y_score[y_true == 1][:, None] - y_score[y_true == 0][None, :]
    return float((np.sign(differences).mean() + 1) / 2)


def fit_reference_logistic_regression(rows) -> np.ndarray:
    """Fit a class-balanced, L2-regularised logistic regression on standardised features.

    Return the coefficients followed by the intercept.
    """
    x = rows[FEATURE_COLUMNS].to_numpy()
    y = rows[LABEL_COL].to_numpy()
    x = np.c_[
        (x - x.mean(axis=0)) / np.where(x.std(axis=0) > 0, x.std(axis=0), 1),
        np.ones(len(y)),
    ]
    weights = len(y) / (2 * np.bincount(y)[y])
    penalty = np.diag([1.0] * len(FEATURE_COLUMNS) + [0.0])
    params = np.zeros(x.shape[1])
    for _ in range(50):
        p = (1 + np.tanh(x @ params / 2)) / 2
        hessian = x.T @ (x * (weights * p * (1 - p))[:, None]) + penalty
        params -= np.linalg.solve(hessian, x.T @ (weights * (p - y)) + penalty @ params)
    return params


def make_labelled_df(spark, num_retained: int, num_churned: int, key: str = "id"):
    return spark.range(num_retained + num_churned).selectExpr(
        f"{key} AS key", f"int(id >= {num_retained}) AS {LABEL_COL}"
    )


@pytest.fixture(scope="module")
def health(spark, sample_data):
    return materialize(scores.account_health(spark, sample_data))


@pytest.fixture(scope="module")
def rows(health):
    return split.stratified_split(build_churn_features(health))


@pytest.fixture(scope="module")
def fitted(rows):
    return models.fit_churn_models(split.get_train_rows(rows))


@pytest.mark.parametrize(
    ("stayers", "churners", "held_out"),
    [
        (2, 2, {1: 1}),
        (6, 2, {0: 1, 1: 1}),
        (97, 2, {0: 24, 1: 1}),
        (30001, 9000, {0: 7501, 1: 2250}),
    ],
)
def test_split_holds_out_exact_count_per_label(spark, stayers, churners, held_out):
    labelled_df = make_labelled_df(spark, stayers, churners)
    test_df = split.get_test_rows(split.stratified_split(labelled_df))
    assert dict(test_df.groupBy(LABEL_COL).count().collect()) == held_out
    planned_counts = (
        split.compute_label_distribution(labelled_df)
        .where("test_rows > 0")
        .select(LABEL_COL, "test_rows")
    )
    assert dict(planned_counts.collect()) == held_out


def test_split_is_unbiased_across_id_ranges_and_duplicate_rows(spark):
    labelled_df = make_labelled_df(
        spark, 40_000, 20_000, key="if(id % 3 = 0, -10000, id)"
    )
    key_buckets = split.stratified_split(labelled_df).groupBy(F.expr("key DIV 10000"))
    for _, test_fraction in key_buckets.agg(
        F.expr("avg(int(split = 'test'))")
    ).collect():
        assert test_fraction == pytest.approx(0.25, abs=0.02)


def test_split_depends_on_seed_but_not_row_order(spark):
    labelled_df = make_labelled_df(spark, 300, 100, key="id DIV 2")
    with simulate_cluster(spark):
        reordered = split.stratified_split(
            labelled_df.orderBy(F.desc("key")).repartition(5)
        )
    assert_same_rows(split.stratified_split(labelled_df), reordered)
    reseeded = split.stratified_split(labelled_df, seed=1)
    assert (
        not reseeded.drop(split.RANDOM_KEY_COL)
        .exceptAll(reordered.drop(split.RANDOM_KEY_COL))
        .isEmpty()
    )


@pytest.mark.parametrize(("stayers", "churners"), [(0, 0), (9, 0), (9, 1), (1, 9)])
def test_split_rejects_label_with_fewer_than_two_rows(spark, stayers, churners):
    with pytest.raises(InsufficientTrainingDataError):
        split.stratified_split(make_labelled_df(spark, stayers, churners))


@pytest.mark.parametrize("fit", [models.fit_logistic, models.fit_forest])
def test_training_rejects_single_class_data(rows, fit):
    with pytest.raises(InsufficientTrainingDataError):
        fit(rows.where(f"{LABEL_COL} = 0"))


def test_standardize_uses_population_statistics_of_training_set(rows):
    rows = rows.withColumn("avg_csat_30d", F.lit(0.1))
    scaled = (
        models.standardize(rows, split.get_train_rows(rows))
        .orderBy(split.RANDOM_KEY_COL)
        .toPandas()
    )
    unscaled = rows.orderBy(split.RANDOM_KEY_COL).toPandas()
    varying_cols = [name for name in FEATURE_COLS if name != "avg_csat_30d"]
    train_pdf = unscaled[unscaled.split == "train"][varying_cols]
    expected = (unscaled[varying_cols] - train_pdf.mean()) / train_pdf.std(ddof=0)
    assert scaled[varying_cols].to_numpy() == pytest.approx(
        expected.to_numpy(), abs=1e-9
    )
    assert (scaled.avg_csat_30d == 0).all()


def test_logistic_model_matches_mllib_on_easy_problem(rows, fitted):
    train_df = split.get_train_rows(rows)
    model = fitted["logistic"]
    examples_df = models.standardize(train_df, train_df).select(
        F.col(LABEL_COL).alias("label"),
        F.expr(map_lookup(LABEL_COL, model.training.class_weights)).alias("weight"),
        array_to_vector(F.array(*FEATURE_COLS)).alias("features"),
    )
    mllib_model = LogisticRegression(
        weightCol="weight",
        regParam=1 / train_df.count(),
        standardization=False,
        tol=1e-12,
    ).fit(examples_df)
    params = [*model.coefficients.values(), model.intercept]
    assert params == pytest.approx(
        [*mllib_model.coefficients, mllib_model.intercept], abs=1e-4
    )


def test_both_models_have_high_auc_on_test_set(rows, fitted):
    scored_df = evaluation.score_with_models(fitted, split.get_test_rows(rows))
    aucs = {
        row.model: row.auc for row in evaluation.compute_roc_auc(scored_df).collect()
    }
    for name, group in scored_df.toPandas().groupby("model"):
        assert aucs[name] == pytest.approx(
            pairwise_auc(group[LABEL_COL], group.probability)
        )
        assert aucs[name] > 0.9
        assert (group.prediction == (group.probability > 0.5)).all()


def test_models_are_independent_of_input_partitioning(spark, rows, fitted):
    with simulate_cluster(spark):
        refitted = models.fit_churn_models(split.get_train_rows(rows).repartition(5))
    for name, model in fitted.items():
        first, second = (
            m.score(rows).orderBy(split.RANDOM_KEY_COL).toPandas()
            for m in (model, refitted[name])
        )
        assert first.probability.to_numpy() == pytest.approx(
            second.probability, abs=1e-9
        )


def test_both_models_train_on_multiple_partitions(rows):
    train_df = split.get_train_rows(rows).repartition(5)
    partition_counts = []

    def record_partition_count(df, *_):
        partition_counts.append(df.select(F.spark_partition_id()).distinct().count())
        return np.zeros(len(FEATURE_COLS) + 1)

    with (
        mock.patch.object(models, "minimise_log_loss", record_partition_count),
        mock.patch.object(
            models.RandomForestClassifier, "fit", side_effect=record_partition_count
        ),
    ):
        models.fit_logistic(train_df)
        models.fit_forest(train_df)
        models.fit_forest(train_df, partitions=3)
    assert partition_counts == [5, models.FOREST_PARTITIONS, 3]


def test_feature_importances_are_ranked_and_sum_to_one(spark, fitted):
    ranked = (
        evaluation.get_feature_importances(spark, fitted["forest"])
        .orderBy("position")
        .toPandas()
    )
    assert sorted(ranked.feature) == sorted(FEATURE_COLS)
    assert ranked.importance.sum() == pytest.approx(1)
    assert ranked.importance.is_monotonic_decreasing
    assert "payment_issue" in set(ranked.feature[:3])


def test_classification_report_matches_hand_computed_metrics(spark):
    outcomes = (
        [("m", 0, 0)] * 5
        + [("m", 1, 0)] * 2
        + [("m", 0, 1), ("m", 1, 1), ("shy", 1, 0)]
    )
    scored_df = spark.createDataFrame(
        outcomes, f"model string, {LABEL_COL} int, prediction int"
    )
    report = {
        row[:2]: row[2:]
        for row in evaluation.classification_report(scored_df).collect()
    }
    retained_metrics = np.array([5 / 7, 5 / 6, 10 / 13])
    churned_metrics = np.array([1 / 2, 1 / 3, 2 / 5])
    assert len(report) == 10
    assert report["m", "Not Churn"] == pytest.approx((*retained_metrics, 6))
    assert report["m", "Churn"] == pytest.approx((*churned_metrics, 3))
    assert report["m", "accuracy"] == pytest.approx((2 / 3, 2 / 3, 2 / 3, 9))
    assert report["m", "macro avg"] == pytest.approx(
        (*(retained_metrics + churned_metrics) / 2, 9)
    )
    assert report["m", "weighted avg"] == pytest.approx(
        (*(2 * retained_metrics + churned_metrics) / 3, 9)
    )
    assert (report["shy", "Churn"], report["shy", "Not Churn"]) == (
        (0, 0, 0, 1),
        (0, 0, 0, 0),
    )


def test_roc_auc_counts_ties_as_half_and_is_null_for_single_class(spark):
    outcomes = [
        ("m", 0, 0.1),
        ("m", 0, 0.5),
        ("m", 1, 0.5),
        ("m", 1, 0.9),
        ("one label", 1, 0.3),
    ]
    scored_df = spark.createDataFrame(
        outcomes, f"model string, {LABEL_COL} int, probability double"
    )
    with simulate_cluster(spark):
        auc_rows = sorted(evaluation.compute_roc_auc(scored_df).collect())
    assert auc_rows == [("m", 2, 2, 0.875), ("one label", 1, 0, None)]


def test_probability_bands_include_upper_bound(spark):
    band_exprs = [
        predictions.probability_band(f"{p}D") for p in (0, 1e-9, 0.33, 0.33001, 0.66, 1)
    ]
    actual = spark.range(1).selectExpr(*band_exprs).first()
    assert tuple(actual) == (None, "Low", "Low", "Medium", "Medium", "High")


def test_risk_band_uses_unrounded_probability(health):
    probability_expr = (
        "explode(array(0.00004D, 0.33004D, 0.66004D, 0.12346D)) AS probability"
    )
    model = mock.Mock(score=lambda df: df.selectExpr("*", probability_expr))
    scored_df = predictions.predict_churn_risk(
        health.where("churn_risk_band = 'Low'").limit(1), model
    )
    assert [row[-3:] for row in scored_df.collect()] == [
        (0.0, "Low", True),
        (0.33, "Medium", False),
        (0.66, "High", False),
        (0.1235, "Low", True),
    ]


def test_top_predictions_break_ties_by_id_then_name_with_nulls_last(spark):
    tied_rows = [
        ("b", "x", 0.5),
        ("a", None, 0.5),
        ("a", "y", 0.5),
        ("c", "x", 0.9),
        ("a", "x", 0.5),
    ]
    other_cols = ["segment", "arr", "health_score", "churn_risk_band", "ml_risk_band"]
    scored_df = spark.createDataFrame(
        tied_rows, ["account_id", "account_name", "ml_churn_probability"]
    )
    top_df = predictions.get_top_churn_predictions(
        scored_df.withColumns(dict.fromkeys(other_cols, F.lit(0))), k=4
    )
    expected = [(1, "c", "x"), (2, "a", "x"), (3, "a", "y"), (4, "a", None)]
    assert [row[:3] for row in top_df.orderBy("position").collect()] == expected


def test_stored_forest_matches_fresh_model_and_keeps_high_auc_a_week_later(
    spark, sample_data, health, fitted
):
    scored_df = churn.score_with_stored_model(spark, sample_data)
    first_day_df = scored_df.where(F.col("as_of_date") == DEFAULT_AS_OF).drop(
        "as_of_date"
    )
    expected_df = predictions.predict_churn_risk(health, fitted["forest"])
    assert_same_rows(first_day_df, expected_df.select(first_day_df.columns))
    next_week_pdf = scored_df.where("as_of_date = '2025-06-08'").toPandas()
    assert (
        pairwise_auc(
            next_week_pdf.churn_risk_band == "High", next_week_pdf.ml_churn_probability
        )
        > 0.9
    )


def test_scoring_raises_on_missing_model_or_feature(health, rows, warehouse, fitted):
    with pytest.raises(UnusableModelError, match="No churn model"):
        score_with_stored_model(health, warehouse, DEFAULT_AS_OF)
    with pytest.raises(UnusableModelError, match="tenure_days"):
        predictions.predict_churn_risk(health.drop("tenure_days"), fitted["forest"])
    with pytest.raises(UnusableModelError, match="seats"):
        replace(fitted["forest"], features=("seats", *FEATURE_COLS[1:])).score(rows)


def test_prediction_job_publishes_all_rows_and_returns_report(
    health, warehouse, fitted
):
    report = publish_predictions(health, warehouse)
    stored_df = warehouse.read(RISK_PREDICTIONS)
    assert_same_rows(
        stored_df, predictions.predict_churn_risk(health, fitted["forest"])
    )
    assert_same_rows(
        stored_df.select(stored_df.columns[:7]), health.select(stored_df.columns[:7])
    )
    assert [len(section) for section in vars(report).values()] == [2, 10, 2, 12, 4]

    stored_pdf = stored_df.toPandas()
    assert (
        pairwise_auc(
            stored_pdf.churn_risk_band == "High", stored_pdf.ml_churn_probability
        )
        > 0.9
    )
    overall = next(row for row in report.agreement if row.churn_risk_band == "All")
    assert overall.accounts == sum(overall[2:6]) == len(stored_pdf)
    bands_match = stored_pdf.churn_risk_band == stored_pdf.ml_risk_band
    assert overall.agreement_rate == pytest.approx(bands_match.mean())

    top_pdf = (
        predictions.get_top_churn_predictions(stored_df).orderBy("position").toPandas()
    )
    assert (
        top_pdf.ml_churn_probability.tolist()
        == stored_pdf.ml_churn_probability.nlargest(20).tolist()
    )


@pytest.fixture(scope="module")
def renewal_scores(spark, larger_data):
    health_df = materialize(scores.account_health(spark, larger_data))
    outcomes_df = Extracts(spark, larger_data).read(RENEWAL_OUTCOMES)
    return health_df, renewals.score_renewals(health_df, outcomes_df)


def test_renewal_model_holds_out_quarter_of_accounts_per_label(renewal_scores):
    health_pdf, scored_pdf = (df.toPandas() for df in renewal_scores)
    assert sorted(scored_pdf.account_id) == sorted(health_pdf.account_id)
    assert (scored_pdf.groupby("account_id").split.nunique() == 1).all()
    assert (scored_pdf.outcome_label.isna() == (scored_pdf.split == "unlabelled")).all()
    for _, accounts in scored_pdf.drop_duplicates("account_id").groupby(
        "outcome_label"
    ):
        assert abs((accounts.split == "test").sum() - len(accounts) / 4) <= 0.5


def test_renewal_model_is_calibrated_and_comparable_to_rule_based_score(renewal_scores):
    health_pdf, scored_pdf = (df.toPandas() for df in renewal_scores)
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    rule_score = test_pdf.account_id.map(
        health_pdf.groupby("account_id").health_score.min()
    )
    assert test_pdf.probability.mean() == pytest.approx(
        test_pdf.outcome_label.mean(), abs=0.03
    )
    aucs = [
        pairwise_auc(test_pdf.outcome_label, y_score)
        for y_score in (test_pdf.probability, -rule_score)
    ]
    assert aucs[0] > aucs[1] - 0.02


def test_forecast_aggregates_unlabelled_accounts(renewal_scores):
    scored_df = renewal_scores[1]
    forecast = renewals.forecast_churn_arr(scored_df, DEFAULT_AS_OF).toPandas()
    unlabelled = scored_df.where("split = 'unlabelled'").toPandas()
    revenue = unlabelled.arr.fillna(0).clip(lower=0)
    probabilities = unlabelled.probability
    expected_totals = (
        len(unlabelled),
        revenue.sum(),
        probabilities.sum(),
        revenue @ probabilities,
    )
    assert forecast.drop(columns="quarter_start").sum().tolist() == pytest.approx(
        expected_totals
    )
    undated = forecast[forecast.quarter_start.isna()]
    assert undated.accounts.sum() == unlabelled.days_to_renewal.isna().sum()
    assert all(
        day.day == 1 and day.month % 3 == 1 for day in forecast.quarter_start.dropna()
    )


def test_forecast_groups_accounts_by_renewal_quarter(spark):
    accounts = [
        (-62, 1),
        (-61, 20),
        (29, 300),
        (30, 4000),
        (121, 50_000),
        (122, 600_000),
    ]
    scored_df = spark.createDataFrame(
        accounts, "days_to_renewal int, arr long"
    ).selectExpr("*", "0.5D AS probability", f"int(NULL) AS {renewals.OUTCOME_COL}")
    forecast = renewals.forecast_churn_arr(scored_df, DEFAULT_AS_OF).collect()
    assert {str(row.quarter_start): row.expected_lost_arr * 2 for row in forecast} == {
        "2025-01-01": 1,
        "2025-04-01": 320,
        "2025-07-01": 54_000,
        "2025-10-01": 600_000,
    }


def test_renewal_model_rejects_single_class_outcomes(spark, health, sample_data):
    retained_df = (
        Extracts(spark, sample_data).read(RENEWAL_OUTCOMES).where("NOT churned")
    )
    with pytest.raises(InsufficientTrainingDataError):
        renewals.score_renewals(health, retained_df)


@pytest.mark.parametrize("data", ["awkward_data", "sample_data"])
def test_fitted_weights_are_no_worse_than_grid_search(spark, request, data):
    data_dir = request.getfixturevalue(data)
    outcomes_df = renewals.get_latest_outcomes(
        Extracts(spark, data_dir).read(RENEWAL_OUTCOMES)
    )
    labelled_pdf = (
        scores.account_sub_scores(spark, data_dir)
        .join(outcomes_df, "account_id")
        .toPandas()
    )
    x = labelled_pdf[list(SUB_SCORES)].to_numpy() / 100
    target = 1 - labelled_pdf.outcome_label.to_numpy()

    def mse(weights):
        return ((np.asarray(weights) @ x.T - target) ** 2).mean(axis=-1)

    count, *weights, current_loss, fitted_loss = churn.fit_score_weights(
        spark, data_dir
    ).first()
    grid = [(*w, 50 - sum(w)) for w in product(range(51), repeat=3) if sum(w) <= 50]
    assert (
        count == len(labelled_pdf)
        and min(weights) >= 0
        and math.isclose(sum(weights), 1)
    )
    assert [current_loss, fitted_loss] == pytest.approx(
        mse([[0.4, 0.3, 0.15, 0.15], weights])
    )
    assert fitted_loss <= mse(np.array(grid) / 50).min() + 1e-12


def test_weight_solver_handles_collinear_sub_scores():
    errors = np.array([[0.2, 0.2, -0.2, -0.2], [0.1, 0.1, -0.1, -0.1]])
    weights = minimise_on_simplex(errors.T @ errors)
    assert weights.sum() == pytest.approx(1) and errors @ weights == pytest.approx(
        [0, 0]
    )


def test_fitted_weights_are_null_without_renewal_outcomes(spark, empty_data):
    assert churn.fit_score_weights(spark, empty_data).collect() == [(0, *[None] * 6)]
