"""Feature engineering for the churn models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from keelwatch.errors import UnusableModelError
from keelwatch.functions.rules import IS_BAD_PAYMENT, IS_HIGH_RISK

LABEL_COL = "churn_label"

# Health table columns used as features, in feature vector order.
_NUMERIC_FEATURES = (
    "active_users_30d",
    "login_recency_days",
    "adopted_features_30d",
    "total_sessions_30d",
    "avg_session_minutes_30d",
    "ticket_count_30d",
    "avg_resolution_hours_30d",
    "avg_csat_30d",
    "days_to_renewal",
    "tenure_days",
    "arr",
)
FEATURE_COLS = (*_NUMERIC_FEATURES, "payment_issue")


def build_churn_features(
    health_df: DataFrame, keep: Sequence[str] = ("account_id",)
) -> DataFrame:
    """Return the `keep` columns, a label (1 for the High risk band) and twelve non-null features.

    The label is subject to target leakage: a bad payment forces the High band and is also a
    feature, so a model trained on it only measures how well the rules can be reproduced. See
    `keelwatch.churn.renewals` for training on actual outcomes.
    """
    if missing_cols := [
        name
        for name in (*_NUMERIC_FEATURES, "payment_status")
        if name not in health_df.columns
    ]:
        raise UnusableModelError(
            f"The health table lacks features: {', '.join(missing_cols)}"
        )
    return health_df.selectExpr(
        *keep,
        f"if({IS_HIGH_RISK}, 1, 0) AS {LABEL_COL}",
        *(
            f"zeroifnull(nanvl(double({name}), NULL)) AS {name}"
            for name in _NUMERIC_FEATURES
        ),
        f"if({IS_BAD_PAYMENT}, 1D, 0D) AS payment_issue",
    )
