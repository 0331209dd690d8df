"""Fit the health score weights to actual renewal outcomes."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.churn.renewals import OUTCOME_COL, get_latest_outcomes
from keelwatch.config import DEFAULT_SCORING, DIMENSIONS, ScoringConfig
from keelwatch.operators.joins import skew_safe_join
from keelwatch.operators.scoring import SUB_SCORES
from keelwatch.runtime import single_row


def fit_score_weights(
    sub_scores_df: DataFrame,
    decisions_df: DataFrame,
    config: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Return a single row with the sub-score weights that minimize mean squared error (MSE).

    The prediction is the score divided by 100, and the target is 1 for retained accounts, else 0.
    Because the weights sum to 1, the score's error is the weighted sum of the sub-score errors.
    The MSE therefore depends on the data only through their 4 x 4 second-moment matrix, which
    Spark computes in a single pass.
    """
    error_exprs = [f"({score} / 100 - (1 - {OUTCOME_COL}))" for score in SUB_SCORES]
    moments_sql = ", ".join(
        f"avg({left} * {right})" for left in error_exprs for right in error_exprs
    )
    labeled_count, mean_products = (
        skew_safe_join(
            sub_scores_df, get_latest_outcomes(decisions_df), ["account_id"], "inner"
        )
        .selectExpr("count(*)", f"array({moments_sql})")
        .first()
    )
    output_cols = [
        *(f"{dimension}_weight" for dimension in DIMENSIONS),
        "current_loss",
        "fitted_loss",
    ]
    values = [None] * len(output_cols)
    if labeled_count:
        moments = np.reshape(mean_products, (len(error_exprs), len(error_exprs)))
        current = np.array(list(config.weights_pct.values())) / 100
        fitted = minimise_on_simplex(moments)
        values = map(
            float, [*fitted, current @ moments @ current, fitted @ moments @ fitted]
        )
    return single_row(sub_scores_df.sparkSession).select(
        F.lit(labeled_count).cast("bigint").alias("labelled_rows"),
        *(
            F.lit(value).cast("double").alias(name)
            for name, value in zip(output_cols, values)
        ),
    )


def minimise_on_simplex(moments: np.ndarray) -> np.ndarray:
    """Return the non-negative weights that sum to 1 and minimize `w @ moments @ w`.

    The minimum is a stationary point on the simplex face where its weights are positive. With only
    a few weights there are few faces, so each is solved exactly with a Lagrange multiplier.
    """
    num_weights = len(moments)
    candidates = list(np.eye(num_weights))
    for face_size in range(2, num_weights + 1):
        for face in map(list, combinations(range(num_weights), face_size)):
            kkt_matrix = np.pad(moments[np.ix_(face, face)], (0, 1), constant_values=1)
            kkt_matrix[-1, -1] = 0
            solution = np.linalg.lstsq(
                kkt_matrix, np.eye(face_size + 1)[-1], rcond=None
            )[0][:-1]
            if (solution > 0).all():
                weights = np.zeros(num_weights)
                weights[face] = solution / solution.sum()
                candidates.append(weights)
    return min(candidates, key=lambda weights: weights @ moments @ weights)
