SELECT account_id,
       count(DISTINCT user_id) AS total_users,
       count(DISTINCT user_id) FILTER (login_day >= '2025-05-02') AS active_users_30d,
       min(DATE '2025-06-01' - login_day)::INTEGER AS login_recency_days
FROM ${dated_users}
GROUP BY ALL
