SELECT account_id, account_name, segment, region, industry, arr, plan_tier, csm_name,
       days_to_renewal, tenure_days, active_users_30d, login_recency_days, adopted_features_30d,
       total_sessions_30d, avg_session_minutes_30d, ticket_count_30d, avg_resolution_hours_30d,
       avg_csat_30d, contract_status, payment_status, health_score, churn_risk_band, risk_reason,
       next_best_action
FROM ${scored_accounts}
