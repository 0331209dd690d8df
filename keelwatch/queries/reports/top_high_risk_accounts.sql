WITH high AS (
    SELECT account_id, account_name, segment, arr, health_score, churn_risk_band, risk_reason,
           next_best_action
    FROM ${account_health}
    WHERE churn_risk_band = 'High'
)
SELECT row_number() OVER (ORDER BY arr DESC, high)::INTEGER AS position, *
FROM high
QUALIFY position <= 20
