-- Users with the days on which they were created and last signed in.
SELECT *,
       CASE WHEN regexp_matches(created_at, '^\d{4}-\d\d-\d\d')
            THEN TRY_CAST(created_at[:10] AS DATE) END AS created_day,
       CASE WHEN regexp_matches(last_login_at, '^\d{4}-\d\d-\d\d')
            THEN TRY_CAST(last_login_at[:10] AS DATE) END AS login_day
FROM bronze_users
