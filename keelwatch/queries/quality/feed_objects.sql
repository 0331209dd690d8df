-- Messages with their payload as `body` if it is a JSON object.
SELECT *, CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END
              AS body
FROM event_feed
