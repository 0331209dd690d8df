WITH rosters AS (
    SELECT account_id, list(user_id ORDER BY user_id) AS user_ids, count(*) AS user_count
    FROM bronze_users
    GROUP BY ALL
)
SELECT account_id, plan_tier, user_ids, user_count
FROM bronze_accounts
JOIN rosters USING (account_id)
