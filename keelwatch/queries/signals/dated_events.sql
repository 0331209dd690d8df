-- Events with the day that their time begins with, if any.
SELECT *,
       CASE WHEN regexp_matches(event_time, '^\d{4}-\d\d-\d\d')
            THEN TRY_CAST(event_time[:10] AS DATE) END AS day
FROM bronze_product_events
