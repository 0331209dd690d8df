WITH compared AS (
    SELECT account_id, active_users_30d,
           count(event_id) AS events_30d,
           count(DISTINCT user_id) AS event_users_30d
    FROM ${user_activity}
    LEFT JOIN (SELECT * FROM ${dated_events} WHERE day >= '2025-05-02') USING (account_id)
    WHERE account_id IS NOT NULL
    GROUP BY ALL
)
SELECT account_id,
       CASE WHEN active_users_30d = 0 AND events_30d > 0 THEN 'events_without_logins'
            WHEN active_users_30d > 0 AND events_30d = 0 THEN 'logins_without_events'
       END AS mismatch,
       active_users_30d, events_30d, event_users_30d
FROM compared
WHERE mismatch IS NOT NULL
