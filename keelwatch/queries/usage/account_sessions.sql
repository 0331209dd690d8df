WITH visits AS (
    SELECT * FROM ${visitor_events} WHERE seen_at >= '2025-05-02'
)
SELECT account_id,
       count(*) AS sessions,
       count(DISTINCT user_id) AS users,
       sum(events)::BIGINT AS events,
       avg(date_diff('second', session_start, session_end)) AS avg_session_seconds
FROM ${sessions_of_visits}
GROUP BY ALL
