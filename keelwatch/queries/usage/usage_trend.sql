WITH series AS (
    SELECT account_id, event_date, ifnull(COLUMNS('^daily_.+'), 0) AS '\0'
    FROM ${account_calendar}
    LEFT JOIN ${usage_daily} USING (account_id, event_date)
)
SELECT *,
       avg(daily_events) OVER (PARTITION BY account_id ORDER BY event_date ROWS 6 PRECEDING)
           AS avg_events_7d
FROM series
