SELECT DISTINCT account_id, trend_date AS event_date
FROM bronze_accounts, ${trend_dates}
WHERE account_id IS NOT NULL
