SELECT account_id, adopted_features_30d, total_sessions_30d, health_score, churn_risk_band,
       risk_reason, next_best_action
FROM ${account_health}
