-- Each event that has an account, a user and a valid time, once.
SELECT DISTINCT event_id, account_id, user_id,
                try_strptime(event_time, '%Y-%m-%dT%H:%M:%S') AS seen_at
FROM bronze_product_events
WHERE regexp_full_match(event_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
  AND account_id IS NOT NULL AND user_id IS NOT NULL AND seen_at IS NOT NULL
