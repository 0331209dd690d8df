SELECT message_id, received_at, judged.* EXCLUDE (message_id, verdict)
FROM event_feed
JOIN ${ingest_event_feed} AS judged USING (message_id)
WHERE verdict IN ('accepted', 'duplicate')
