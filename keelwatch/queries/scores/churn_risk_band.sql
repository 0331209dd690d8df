SELECT account_id, raw_score, health_score, churn_risk_band
FROM ${scored_accounts}
