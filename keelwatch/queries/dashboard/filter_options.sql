WITH in_use AS (
    SELECT DISTINCT unnest(['segment', 'plan_tier', 'region']) AS dimension,
                    unnest([segment, plan_tier, region]) AS value
    FROM bronze_accounts
    WHERE account_id IS NOT NULL
)
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY value)::INTEGER AS position
FROM in_use
WHERE value IS NOT NULL
UNION ALL
SELECT 'churn_risk_band', unnest(['High', 'Medium', 'Low']), unnest([1, 2, 3])
