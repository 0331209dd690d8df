WITH ordered AS (
    SELECT *,
           row_number() OVER (ORDER BY arr DESC, health_score, account_id, churn_risk_band,
                                       risk_reason, next_best_action) AS place
    FROM ${account_health}
    WHERE churn_risk_band <> 'Low'
),
once_each AS (
    SELECT * FROM ordered QUALIFY place = min(place) OVER (PARTITION BY csm_name, account_id)
)
SELECT csm_name,
       row_number() OVER (PARTITION BY csm_name ORDER BY place)::INTEGER AS position,
       account_id, arr, health_score, churn_risk_band, risk_reason, next_best_action
FROM once_each
QUALIFY position <= 20
