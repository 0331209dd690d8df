"""L2-regularized logistic regression using Newton's method, with one Spark aggregation per iteration.

A few very large accounts dominate the feature variances, so the problem becomes more
ill-conditioned as the data grows. MLlib's L-BFGS then takes hundreds of passes and still fails to
converge. Newton's method is scale-invariant and takes about a dozen passes at any data size.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from keelwatch.functions.sql import sql_literal, aliased_exprs
from keelwatch.runtime import cached

_MAX_ITERATIONS = 500

# Convergence is quadratic near the minimum, so the remaining error at this tolerance is negligible.
_STEP_TOLERANCE = 1e-3


def minimise_log_loss(train_df: DataFrame, feature_cols: Sequence[str]) -> np.ndarray:
    """Return the fitted coefficients of `feature_cols`, followed by the intercept.

    `train_df` must have `label` and `weight` columns. The objective is the weighted sum of log
    losses plus half the sum of squared coefficients; the intercept is not regularized.
    """
    penalty = np.diag([1.0] * len(feature_cols) + [0.0])
    best_coefs = np.zeros(len(penalty))
    step = np.zeros(len(penalty))
    best_loss = np.inf
    with cached(train_df):
        for _ in range(_MAX_ITERATIONS):
            coefs = best_coefs - step
            loss, gradient, hessian = _compute_loss_and_derivatives(
                train_df, [*feature_cols, "1D"], coefs
            )
            loss += coefs @ penalty @ coefs / 2
            if loss <= best_loss:
                best_coefs, best_loss = coefs, loss
                step = np.linalg.solve(hessian + penalty, gradient + penalty @ coefs)
            else:
                step /= 2
            if np.abs(step).max() < _STEP_TOLERANCE:
                break
    return best_coefs - step


def _compute_loss_and_derivatives(
    train_df: DataFrame, feature_exprs: Sequence[str], coefs: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the log loss, gradient and Hessian at `coefs` in a single aggregation."""
    # Plain literals would be inlined into the generated code, forcing a recompile on every iteration.
    coef_exprs = (
        f"{sql_literal(coef)} AS term_{index}"
        for index, coef in enumerate(coefs.tolist())
    )
    margin = " + ".join(
        f"term_{index} * {feature}" for index, feature in enumerate(feature_exprs)
    )
    per_row_exprs = aliased_exprs(
        loss="weight * (greatest(margin, 0) + log1p(exp(-abs(margin))) - label * margin)",
        slope="weight * (1 / (1 + exp(-margin)) - label)",
        bend="weight / (2 + 2 * cosh(margin))",
    )
    upper_indices = np.triu_indices(len(feature_exprs))
    gradient_exprs = (f"sum(slope * {feature})" for feature in feature_exprs)
    hessian_exprs = (
        f"sum(bend * {feature_exprs[i]} * {feature_exprs[j]})"
        for i, j in zip(*upper_indices)
    )
    ((loss, gradient, hessian_upper),) = (
        train_df.selectExpr("*", f"inline(array(struct({', '.join(coef_exprs)})))")
        .selectExpr("*", f"{margin} AS margin")
        .select("*", *per_row_exprs)
        .selectExpr(
            "sum(loss)",
            f"array({', '.join(gradient_exprs)})",
            f"array({', '.join(hessian_exprs)})",
        )
        .collect()
    )
    hessian = np.zeros((len(feature_exprs), len(feature_exprs)))
    hessian[upper_indices] = hessian.T[upper_indices] = hessian_upper
    return loss, np.array(gradient), hessian
