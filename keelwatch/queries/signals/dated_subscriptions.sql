-- Subscriptions with the day on which they renew.
SELECT *,
       CASE WHEN regexp_matches(renewal_date, '^\d{4}-\d\d-\d\d')
            THEN TRY_CAST(renewal_date[:10] AS DATE) END AS renewal_day
FROM bronze_subscriptions
