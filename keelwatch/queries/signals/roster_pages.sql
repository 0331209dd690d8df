WITH paged AS (
    SELECT *, (row_number() OVER (PARTITION BY account_id ORDER BY user_id) + 99) // 100 AS page
    FROM (SELECT DISTINCT account_id, user_id FROM bronze_users WHERE account_id IS NOT NULL)
)
SELECT account_id, page, list(user_id ORDER BY user_id) AS user_ids
FROM paged
GROUP BY ALL
