SELECT accounts.* EXCLUDE (start_date, renewal_date),
       ifnull(total_users, 0) AS total_users,
       ifnull(active_users_30d, 0) AS active_users_30d,
       ifnull(login_recency_days, 90) AS login_recency_days,
       ifnull(adopted_features_30d, 0) AS adopted_features_30d,
       ifnull(total_sessions_30d, 0) AS total_sessions_30d,
       ifnull(avg_session_minutes_30d, 0) AS avg_session_minutes_30d,
       ifnull(ticket_count_30d, 0) AS ticket_count_30d,
       ifnull(critical_tickets_30d, 0) AS critical_tickets_30d,
       ifnull(avg_resolution_hours_30d, 0) AS avg_resolution_hours_30d,
       ifnull(avg_csat_30d, 3) AS avg_csat_30d,
       ifnull(open_tickets_30d, 0) AS open_tickets_30d,
       contract_status, payment_status, mrr
FROM ${clean_accounts} AS accounts
LEFT JOIN ${clean_subscriptions} USING (account_id)
LEFT JOIN ${user_activity} USING (account_id)
LEFT JOIN ${feature_adoption} USING (account_id)
LEFT JOIN ${support_summary} USING (account_id)
