SELECT view_name,
       count(account_id) AS account_count,
       ifnull(sum(arr), 0)::BIGINT AS total_arr,
       ifnull(avg(health_score), 0) AS avg_health_score,
       avg(if(churn_risk_band = 'High', 100, 0)) AS pct_high_risk,
       ifnull(sum(arr) FILTER (churn_risk_band <> 'Low'), 0)::BIGINT AS arr_at_risk
FROM dashboard_views
LEFT JOIN ${view_accounts} USING (view_name)
GROUP BY ALL
