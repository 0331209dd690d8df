SELECT account_id,
       count(*) FILTER (day BETWEEN '2025-04-28' AND '2025-05-25') AS baseline_events,
       count(*) FILTER (day BETWEEN '2025-05-26' AND '2025-06-01') AS recent_events,
       100 * (1 - 4 * recent_events / baseline_events) AS drop_pct
FROM ${dated_events}
WHERE account_id IS NOT NULL
GROUP BY account_id
HAVING baseline_events >= 20 AND 8 * recent_events < baseline_events
