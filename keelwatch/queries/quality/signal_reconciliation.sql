WITH traced AS (
    SELECT source,
           CASE WHEN day IS NULL THEN 'no_date'
                WHEN day < '2025-05-02' THEN 'outside_window'
                WHEN account_id IS NULL THEN 'no_account'
                WHEN account_id IN (SELECT account_id FROM bronze_accounts) THEN 'scored'
                ELSE 'unknown_account'
           END AS fate
    FROM (SELECT 'events' AS source, account_id, day FROM ${dated_events}
          UNION ALL
          SELECT 'tickets', account_id, day FROM ${dated_tickets})
),
published AS (
    SELECT unnest(['events', 'tickets']) AS source,
           unnest([sum(total_sessions_30d), sum(ticket_count_30d)]) AS total
    FROM ${account_health}
),
lines AS (
    SELECT *, unnest(['no_date', 'outside_window', 'no_account', 'unknown_account', 'scored'])
                  AS fate
    FROM published
)
SELECT source, fate,
       ifnull(counted, 0) AS raw_rows,
       if(fate = 'scored', ifnull(total, 0), 0)::BIGINT AS published_count
FROM lines
LEFT JOIN (SELECT source, fate, count(*) AS counted FROM traced GROUP BY ALL) USING (source, fate)
