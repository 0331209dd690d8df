WITH all_events AS (
    SELECT account_id, day, user_id, session_minutes FROM ${dated_events}
    UNION ALL
    SELECT account_id, event_time[:10]::DATE, user_id, session_minutes
    FROM ${ingest_event_feed}
    WHERE verdict = 'accepted'
)
SELECT account_id,
       day AS event_date,
       count(*) AS daily_events,
       count(DISTINCT user_id) AS daily_active_users,
       sum(session_minutes)::BIGINT AS daily_session_minutes
FROM all_events
WHERE day >= '2025-03-10'
GROUP BY ALL
