WITH records AS (
    SELECT account_id, account_name, csm_name, arr, health_score, churn_risk_band, risk_reason,
           next_best_action, DATE '2025-06-01' AS as_of_date
    FROM ${account_health}
)
SELECT *
FROM records
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY health_score, records) = 1
