WITH incidents AS (
    SELECT account_id, day AS ticket_date, count(DISTINCT ticket_id) AS critical_tickets
    FROM ${dated_tickets}
    WHERE account_id IS NOT NULL AND severity IN ('P1', 'P2')
      AND day BETWEEN '2025-03-10' AND '2025-05-25'
    GROUP BY ALL
)
SELECT account_id, ticket_date, critical_tickets,
       sum(if(ticket_date - event_date BETWEEN 1 AND 7, daily_events, 0))::BIGINT AS events_before,
       sum(if(event_date - ticket_date BETWEEN 1 AND 7, daily_events, 0))::BIGINT AS events_after,
       100 * (events_after - events_before) / nullif(events_before, 0) AS change_pct
FROM incidents
LEFT JOIN ${usage_daily} USING (account_id)
GROUP BY account_id, ticket_date, critical_tickets
