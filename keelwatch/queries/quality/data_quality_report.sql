WITH checked (table_name, row_key, content, account_id, bad_date, bad_number) AS (
    SELECT 'bronze_accounts', account_id, to_json(t), account_id,
           (start_date IS NULL) <> (start_day IS NULL)
               OR (renewal_date IS NULL) <> (renewal_day IS NULL),
           arr < 0
    FROM ${dated_accounts} AS t
    UNION ALL
    SELECT 'bronze_users', user_id, to_json(t), account_id,
           (created_at IS NULL) <> (created_day IS NULL)
               OR (last_login_at IS NULL) <> (login_day IS NULL),
           false
    FROM ${dated_users} AS t
    UNION ALL
    SELECT 'bronze_product_events', event_id, to_json(t), account_id,
           (event_time IS NULL) <> (day IS NULL), session_minutes < 0
    FROM ${dated_events} AS t
    UNION ALL
    SELECT 'bronze_subscriptions', subscription_id, to_json(t), account_id,
           (renewal_date IS NULL) <> (renewal_day IS NULL), mrr < 0
    FROM ${dated_subscriptions} AS t
    UNION ALL
    SELECT 'bronze_support_tickets', ticket_id, to_json(t), account_id,
           (created_at IS NULL) <> (day IS NULL), resolution_hours < 0 OR csat NOT BETWEEN 1 AND 5
    FROM ${dated_tickets} AS t
),
with_variants AS (
    SELECT *, count(DISTINCT content) OVER (PARTITION BY table_name, row_key) AS variants
    FROM checked
),
names AS (
    SELECT unnest(['bronze_accounts', 'bronze_users', 'bronze_product_events',
                   'bronze_subscriptions', 'bronze_support_tickets']) AS table_name
)
SELECT table_name,
       count(content) AS row_count,
       count(content) - count(DISTINCT content) AS repeated_rows,
       count(DISTINCT row_key) FILTER (variants > 1) AS conflicting_keys,
       count(content) - count(account_id) AS null_account_rows,
       count(account_id) FILTER (account_id NOT IN (SELECT account_id FROM ${clean_accounts}))
           AS unknown_account_rows,
       count(*) FILTER (bad_date) AS bad_date_rows,
       count(*) FILTER (bad_number) AS bad_number_rows
FROM names
LEFT JOIN with_variants USING (table_name)
GROUP BY table_name
