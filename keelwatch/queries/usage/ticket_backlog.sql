WITH aged AS (
    SELECT *, (as_of_date - day)::INTEGER AS age
    FROM (SELECT *, DATE '2025-03-04' + unnest(range(90))::INTEGER AS as_of_date
          FROM ${dated_tickets})
)
SELECT account_id, as_of_date,
       count(DISTINCT ticket_id) AS open_tickets,
       count(DISTINCT ticket_id) FILTER (severity IN ('P1', 'P2')) AS critical_open_tickets,
       max(age) AS oldest_age_days
FROM aged
WHERE account_id IS NOT NULL
  AND age >= 0
  AND (status IN ('Open', 'In Progress') OR resolution_hours > 24 * (age + 1))
GROUP BY ALL
