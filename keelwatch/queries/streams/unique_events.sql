SELECT DISTINCT * RENAME (day AS event_date)
FROM ${dated_events}
