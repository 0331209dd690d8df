SELECT view_name, account_id, account_name, segment, plan_tier, region, arr, health_score,
       churn_risk_band
FROM ${view_accounts}
