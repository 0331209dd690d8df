WITH segments AS (
    SELECT segment,
           (sum(arr) FILTER (churn_risk_band = 'High'))::BIGINT AS high_risk_arr,
           (sum(arr) FILTER (churn_risk_band = 'Medium'))::BIGINT AS medium_risk_arr,
           round(avg(health_score)::DECIMAL(18, 9), 1)::DOUBLE AS avg_health_score
    FROM ${account_health}
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY high_risk_arr DESC, segment)::INTEGER AS position
FROM segments
