WITH weekly AS (
    SELECT account_id, as_of_date,
           arg_min(churn_risk_band, list_position(['High', 'Medium', 'Low'], churn_risk_band))
               AS band,
           ifnull(max(arr), 0) AS arr
    FROM ${health_backfill}
    GROUP BY ALL
)
SELECT later.as_of_date,
       ifnull(earlier.band, 'New') AS from_band,
       later.band AS to_band,
       count(*) AS accounts,
       sum(later.arr)::BIGINT AS total_arr
FROM weekly AS later
LEFT JOIN weekly AS earlier
    ON earlier.account_id = later.account_id AND earlier.as_of_date = later.as_of_date - 7
WHERE later.as_of_date > '2025-03-09'
GROUP BY ALL
