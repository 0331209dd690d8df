WITH checked AS (
    SELECT message_id, body,
           list_bool_and([ifnull(json_type(body, '/' || name) IN ('VARCHAR', 'NULL'), true)
                          FOR name IN ['event_id', 'event_time', 'account_id', 'user_id',
                                       'event_type', 'feature_name', 'device_type']])
           AND (body ->> 'event_id') <> ''
           AND regexp_full_match(body ->> 'event_time', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
           AND try_strptime(body ->> 'event_time', '%Y-%m-%dT%H:%M:%S') IS NOT NULL
           AND ((body ->> 'session_minutes') IS NULL
                OR json_type(body, '/session_minutes') IN ('BIGINT', 'UBIGINT')
                   AND TRY_CAST(body ->> 'session_minutes' AS BIGINT) IS NOT NULL) AS is_valid
    FROM ${feed_objects}
),
parsed AS (
    SELECT *, if(is_valid, body, NULL) AS event, event ->> 'event_id' AS id FROM checked
)
SELECT message_id,
       CASE WHEN body IS NULL THEN 'malformed'
            WHEN event IS NULL THEN 'invalid'
            WHEN id IN (SELECT event_id FROM bronze_product_events) THEN 'duplicate'
            WHEN message_id > min(message_id) OVER (PARTITION BY id) THEN 'duplicate'
            ELSE 'accepted'
       END AS verdict,
       id AS event_id,
       event ->> 'event_time' AS event_time,
       event ->> 'account_id' AS account_id,
       event ->> 'user_id' AS user_id,
       event ->> 'event_type' AS event_type,
       event ->> 'feature_name' AS feature_name,
       (event ->> 'session_minutes')::BIGINT AS session_minutes,
       event ->> 'device_type' AS device_type
FROM parsed
