-- Tickets with the day on which they were raised, and NaN satisfaction read as no response.
SELECT *,
       CASE WHEN regexp_matches(created_at, '^\d{4}-\d\d-\d\d')
            THEN TRY_CAST(created_at[:10] AS DATE) END AS day,
       CASE WHEN NOT isnan(csat_score) THEN csat_score END AS csat
FROM bronze_support_tickets
