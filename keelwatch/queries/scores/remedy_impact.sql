WITH trials AS (
    SELECT account_id, arr, days_to_renewal, tenure_days, total_users, login_recency_days,
           COLUMNS('_30d$'), contract_status, payment_status,
           score AS current_score, churn_risk_band AS current_band,
           unnest(['billing', 'engagement', 'enablement', 'escalation', 'satisfaction']) AS remedy
    FROM ${scored_accounts}
    WHERE churn_risk_band IN ('High', 'Medium')
),
features AS (
    SELECT * REPLACE (
        if(remedy = 'billing' AND payment_status IN ('Overdue', 'Failed'), 'Current',
           payment_status) AS payment_status,
        if(remedy = 'engagement' AND total_users > 0, total_users, active_users_30d)
            AS active_users_30d,
        if(remedy = 'engagement' AND total_users > 0, 0, login_recency_days) AS login_recency_days,
        if(remedy = 'enablement', greatest(adopted_features_30d, 8), adopted_features_30d)
            AS adopted_features_30d,
        if(remedy = 'escalation', 0, critical_tickets_30d) AS critical_tickets_30d,
        if(remedy = 'satisfaction', greatest(avg_csat_30d, 4.5), avg_csat_30d) AS avg_csat_30d)
    FROM trials
)
SELECT account_id, arr, remedy, current_band, churn_risk_band AS new_band,
       health_score AS new_health_score, (score - current_score)::DOUBLE AS score_gain
FROM ${scored_features}
WHERE score > current_score OR new_band <> current_band
