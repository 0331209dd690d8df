SELECT count(*) AS total_accounts,
       sum(arr)::BIGINT AS total_arr,
       round(avg(health_score)::DECIMAL(18, 9), 1)::DOUBLE AS avg_health_score,
       round(avg(if(churn_risk_band = 'High', 100, 0))::DECIMAL(18, 9), 1)::DOUBLE AS pct_high_risk,
       sum(if(churn_risk_band = 'Low', 0, arr))::BIGINT AS net_revenue_at_risk,
       round(avg(avg_csat_30d)::DECIMAL(18, 9), 2)::DOUBLE AS avg_csat,
       round(avg(active_users_30d)::DECIMAL(18, 9), 1)::DOUBLE AS avg_active_users_30d
FROM ${account_health}
