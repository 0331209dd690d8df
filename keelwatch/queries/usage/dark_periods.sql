WITH series AS (
    SELECT account_id, event_date, daily_events,
           count(daily_events) OVER (PARTITION BY account_id ORDER BY event_date) AS active_so_far
    FROM (SELECT DISTINCT account_id, trend_date AS event_date
          FROM ${usage_daily}, ${trend_dates})
    LEFT JOIN ${usage_daily} USING (account_id, event_date)
)
SELECT account_id,
       min(event_date) AS start_date,
       max(event_date) AS end_date,
       count(*)::INTEGER AS dark_days,
       end_date = '2025-06-01' AS ongoing
FROM series
WHERE daily_events IS NULL AND active_so_far > 0
GROUP BY account_id, active_so_far
HAVING dark_days >= 7
