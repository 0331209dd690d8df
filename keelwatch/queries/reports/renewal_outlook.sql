SELECT CASE WHEN days_to_renewal > 90 THEN 'later'
            WHEN days_to_renewal > 60 THEN '61-90'
            WHEN days_to_renewal > 30 THEN '31-60'
            WHEN days_to_renewal >= 0 THEN '0-30'
            WHEN days_to_renewal < 0 THEN 'past due'
            ELSE 'unknown'
       END AS horizon,
       segment,
       count(*) AS accounts,
       count(*) FILTER (churn_risk_band = 'High') AS high_risk_accounts,
       ifnull(sum(arr), 0)::BIGINT AS renewing_arr,
       ifnull(sum(arr) FILTER (churn_risk_band = 'High'), 0)::BIGINT AS high_risk_arr,
       ifnull(sum(arr) FILTER (churn_risk_band <> 'Low'), 0)::BIGINT AS arr_at_risk
FROM ${account_health}
GROUP BY ALL
