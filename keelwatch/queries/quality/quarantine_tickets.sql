WITH checked AS (
    SELECT ticket_id, account_id, created_at,
           if(account_id IN (SELECT account_id FROM bronze_accounts), [], ['account'])
               || if(day <= '2025-06-01', [], ['date'])
               || if(severity IN ('P1', 'P2', 'P3', 'P4'), [], ['severity'])
               || if(status IN ('Open', 'In Progress', 'Resolved', 'Closed'), [], ['status'])
               || if(resolution_hours < 0, ['hours'], [])
               || if(csat < 1 OR csat > 5, ['csat'], []) AS failed_rules
    FROM ${dated_tickets}
)
SELECT * FROM checked WHERE len(failed_rules) > 0
