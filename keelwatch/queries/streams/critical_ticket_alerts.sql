WITH critical AS (
    SELECT account_id, ticket_id, min(day) AS raised_on
    FROM ${dated_tickets}
    WHERE account_id IS NOT NULL AND severity IN ('P1', 'P2') AND day >= '2025-05-02'
    GROUP BY ALL
)
SELECT account_id,
       count(*) AS critical_tickets,
       list(raised_on ORDER BY raised_on)[3] AS reached_on,
       max(raised_on) AS latest_on
FROM critical
GROUP BY ALL
HAVING critical_tickets >= 3
