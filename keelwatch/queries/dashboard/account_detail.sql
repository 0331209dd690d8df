WITH candidates AS (
    SELECT * EXCLUDE (selected_account, tenure_days)
    FROM ${view_accounts}
    WHERE selected_account IS NULL OR selected_account = account_name
)
SELECT *
FROM candidates
QUALIFY row_number() OVER (PARTITION BY view_name ORDER BY health_score, candidates) = 1
