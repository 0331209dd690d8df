SELECT account_id,
       day AS event_date,
       count(*) AS daily_events,
       count(DISTINCT user_id) AS daily_active_users,
       sum(session_minutes)::BIGINT AS daily_session_minutes
FROM ${dated_events}
WHERE day >= '2025-03-03'
GROUP BY ALL
