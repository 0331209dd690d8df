WITH visits AS ${visitor_events}
SELECT * FROM ${sessions_of_visits}
