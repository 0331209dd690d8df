SELECT account_id, user_id,
       bool_or(ifnull(is_admin, false)) AS is_admin,
       count(DISTINCT day) AS active_days,
       max(day) AS last_seen,
       (DATE '2025-06-01' - last_seen)::INTEGER AS quiet_days
FROM (SELECT DISTINCT account_id, user_id, is_admin FROM bronze_users)
JOIN ${dated_events} USING (account_id, user_id)
WHERE day BETWEEN '2025-03-04' AND '2025-06-01'
GROUP BY account_id, user_id
QUALIFY row_number() OVER (PARTITION BY account_id
                           ORDER BY active_days DESC, last_seen DESC, user_id) = 1
