WITH bands AS (
    SELECT churn_risk_band,
           count(*) AS accounts,
           round(avg(health_score)::DECIMAL(18, 9), 1)::DOUBLE AS avg_score,
           sum(arr)::BIGINT AS total_arr,
           round(avg(avg_csat_30d)::DECIMAL(18, 9), 2)::DOUBLE AS avg_csat
    FROM ${account_health}
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY avg_score, churn_risk_band)::INTEGER AS position
FROM bands
