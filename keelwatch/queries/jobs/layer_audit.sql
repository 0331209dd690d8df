SELECT 'bronze_accounts' AS table_name, count(*) AS row_count FROM bronze_accounts
UNION ALL SELECT 'bronze_users', count(*) FROM bronze_users
UNION ALL SELECT 'bronze_product_events', count(*) FROM bronze_product_events
UNION ALL SELECT 'bronze_subscriptions', count(*) FROM bronze_subscriptions
UNION ALL SELECT 'bronze_support_tickets', count(*) FROM bronze_support_tickets
