SELECT account_id,
       count(*) AS ticket_count_30d,
       count(*) FILTER (severity IN ('P1', 'P2')) AS critical_tickets_30d,
       round(10 * sum(resolution_hours) / count(resolution_hours)) / 10 AS avg_resolution_hours_30d,
       round(avg(csat)::DECIMAL(30, 9), 2)::DOUBLE AS avg_csat_30d,
       count(*) FILTER (status IN ('Open', 'In Progress')) AS open_tickets_30d
FROM ${dated_tickets}
WHERE day >= '2025-05-02'
GROUP BY ALL
