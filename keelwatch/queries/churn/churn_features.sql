WITH measures AS (
    SELECT account_id, churn_risk_band, payment_status, active_users_30d, login_recency_days,
           adopted_features_30d, total_sessions_30d, avg_session_minutes_30d, ticket_count_30d,
           avg_resolution_hours_30d, avg_csat_30d, days_to_renewal, tenure_days, arr
    FROM ${account_health}
)
SELECT account_id,
       if(churn_risk_band = 'High', 1, 0) AS churn_label,
       ifnull(COLUMNS(* EXCLUDE (account_id, churn_risk_band, payment_status)), 0)::DOUBLE,
       if(payment_status IN ('Overdue', 'Failed'), 1, 0)::DOUBLE AS payment_issue
FROM measures
