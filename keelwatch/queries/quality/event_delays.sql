-- Each new event's delay, from which the lateness report's figures and true ranks follow.
SELECT received_at::DATE AS received_date, account_id,
       floor(epoch(received_at) - epoch(event_time::TIMESTAMP))::BIGINT AS delay,
       received_at >= event_time[:10]::DATE + INTERVAL 30 HOURS AS late
FROM event_feed
JOIN ${ingest_event_feed} USING (message_id)
WHERE verdict = 'accepted'
