WITH fields AS (
    SELECT *, unnest(list_distinct(json_keys(body) || expected)) AS field_name
    FROM ${feed_objects},
         (SELECT ['event_id', 'event_time', 'account_id', 'user_id', 'event_type', 'feature_name',
                  'session_minutes', 'device_type'] AS expected)
    WHERE body IS NOT NULL
),
typed AS (
    SELECT *,
           json_type(body, '/' || field_name) AS kind,
           CASE WHEN kind IS NULL THEN 'absent'
                WHEN kind = 'VARCHAR' THEN 'string'
                WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(kind)
           END AS found
    FROM fields
),
judged AS (
    SELECT *,
           CASE WHEN found = 'absent' THEN 'missing'
                WHEN NOT list_contains(expected, field_name) THEN 'added'
                WHEN found NOT IN ('null', if(field_name = 'session_minutes', 'number', 'string'))
                    THEN 'retyped'
           END AS drift
    FROM typed
)
SELECT received_at::DATE AS received_date, field_name, found AS json_type, drift,
       count(*) AS messages, min(message_id) AS first_message_id
FROM judged
WHERE drift IS NOT NULL
GROUP BY ALL
