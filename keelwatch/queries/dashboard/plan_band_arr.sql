SELECT view_name, plan_tier, churn_risk_band,
       ifnull(sum(arr), 0)::BIGINT AS arr,
       ifnull(list_position(['Starter', 'Growth', 'Professional', 'Enterprise'], plan_tier), 5)
           AS plan_position
FROM ${view_accounts}
WHERE churn_risk_band <> 'Low' AND plan_tier IS NOT NULL
GROUP BY ALL
