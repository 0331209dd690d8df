SELECT * EXCLUDE (day, csat), day AS created_on
FROM ${dated_tickets}
WHERE DATE '2025-06-01' - day <= 30
