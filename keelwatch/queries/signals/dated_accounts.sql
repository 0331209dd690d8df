-- Accounts with the days on which they start and renew.
SELECT *,
       CASE WHEN regexp_matches(start_date, '^\d{4}-\d\d-\d\d')
            THEN TRY_CAST(start_date[:10] AS DATE) END AS start_day,
       CASE WHEN regexp_matches(renewal_date, '^\d{4}-\d\d-\d\d')
            THEN TRY_CAST(renewal_date[:10] AS DATE) END AS renewal_day
FROM bronze_accounts
