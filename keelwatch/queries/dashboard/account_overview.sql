SELECT view_name, account_name AS account, segment, plan_tier AS plan, region,
       '$' || format('{:,}', arr) AS arr,
       format('{:.1f}', health_score) AS health_score,
       MAP {'High': '🔴', 'Medium': '🟡', 'Low': '🟢'}[churn_risk_band] || ' ' || churn_risk_band
           AS churn_risk,
       active_users_30d, days_to_renewal, risk_reason AS primary_risk_reason
FROM ${view_accounts}
