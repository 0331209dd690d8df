SELECT account_id, account_name, segment, plan_tier, active_users_30d, login_recency_days,
       adopted_features_30d, avg_session_minutes_30d
FROM ${clean_accounts}
JOIN ${user_activity} USING (account_id)
JOIN ${feature_adoption} USING (account_id)
