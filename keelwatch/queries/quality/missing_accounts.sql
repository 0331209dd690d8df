WITH mentions (account_id, source, mrr) AS (
    SELECT account_id, 'subscription', mrr FROM bronze_subscriptions
    UNION ALL SELECT account_id, 'user', 0 FROM bronze_users
    UNION ALL SELECT account_id, 'event', 0 FROM bronze_product_events
    UNION ALL SELECT account_id, 'ticket', 0 FROM bronze_support_tickets
)
SELECT account_id,
       count(*) FILTER (source = 'user') AS user_rows,
       count(*) FILTER (source = 'event') AS event_rows,
       count(*) FILTER (source = 'subscription') AS subscription_rows,
       count(*) FILTER (source = 'ticket') AS ticket_rows,
       ifnull(sum(mrr), 0)::BIGINT AS unscored_mrr
FROM mentions
ANTI JOIN bronze_accounts USING (account_id)
WHERE account_id IS NOT NULL
GROUP BY ALL
