-- The sessions in a table or subquery named `visits`, shaped like visitor_events.
WITH pauses AS (
    SELECT *,
           date_diff('second', lag(seen_at) OVER timeline, seen_at) AS pause
    FROM visits
    WINDOW timeline AS (PARTITION BY account_id, user_id ORDER BY seen_at)
),
numbered AS (
    SELECT *,
           sum(if(pause > 1800, 1, 0)) OVER (PARTITION BY account_id, user_id ORDER BY seen_at)
               AS number
    FROM pauses
)
SELECT account_id, user_id,
       min(seen_at) AS session_start, max(seen_at) AS session_end, count(*) AS events
FROM numbered
GROUP BY account_id, user_id, number
