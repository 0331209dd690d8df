"""Business rules shared across reports, as SQL expressions."""

from keelwatch.config import BAD_PAYMENT_STATUSES, CRITICAL_SEVERITIES, RISK_BANDS
from keelwatch.functions.sql import case_when, sql_list

IS_HIGH_RISK = "churn_risk_band = 'High'"

# Revenue "at risk" always covers both the High and the Medium band.
IS_AT_RISK = "churn_risk_band IN ('High', 'Medium')"

# Aggregate expression: the highest risk band across an account's health rows.
WORST_BAND_EXPR = case_when(
    (f"any(churn_risk_band = '{band}')", band) for band in RISK_BANDS
)

IS_BAD_PAYMENT = f"payment_status IN ({sql_list(BAD_PAYMENT_STATUSES)})"

IS_CRITICAL_TICKET = f"severity IN ({sql_list(CRITICAL_SEVERITIES)})"

# Some exports write NaN instead of null for a ticket that was never rated.
CSAT_SCORE_EXPR = "nanvl(csat_score, NULL)"
