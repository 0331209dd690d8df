WITH newcomers AS (
    SELECT user_id, min(created_day) AS signed_up,
           date_trunc('week', signed_up)::DATE AS cohort_week
    FROM ${dated_users}
    GROUP BY user_id
),
user_weeks AS (
    SELECT *, unnest(range((DATE '2025-06-02' - cohort_week) // 7))::INTEGER AS week_number
    FROM newcomers
    WHERE cohort_week BETWEEN '2025-02-03' AND '2025-05-26'
)
SELECT cohort_week, week_number,
       count(DISTINCT user_weeks.user_id) AS cohort_users,
       count(DISTINCT events.user_id) AS active_users,
       100 * active_users / cohort_users AS retention_pct
FROM user_weeks
LEFT JOIN ${dated_events} AS events
       ON events.user_id = user_weeks.user_id
      AND date_trunc('week', day) = cohort_week + 7 * week_number
      AND day >= signed_up
GROUP BY cohort_week, week_number
