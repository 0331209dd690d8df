SELECT segment, plan_tier, region,
       count(*) AS account_count,
       sum(arr)::BIGINT AS total_arr,
       round(avg(health_score)::DECIMAL(18, 9), 1)::DOUBLE AS avg_health_score,
       count(*) FILTER (churn_risk_band = 'High') AS high_risk_count,
       count(*) FILTER (churn_risk_band = 'Medium') AS medium_risk_count,
       count(*) FILTER (churn_risk_band = 'Low') AS low_risk_count,
       sum(if(churn_risk_band = 'Low', 0, arr))::BIGINT AS arr_at_risk
FROM ${account_health}
GROUP BY ALL
