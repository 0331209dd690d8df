WITH plans AS (
    SELECT *, count(*) OVER (PARTITION BY plan_tier) AS plan_accounts
    FROM (SELECT DISTINCT account_id, plan_tier FROM ${clean_accounts})
)
SELECT plan_tier, feature_name,
       count(DISTINCT account_id) AS adopting_accounts,
       plan_accounts,
       100 * adopting_accounts / plan_accounts AS adoption_pct,
       count(DISTINCT user_id) AS users
FROM plans
JOIN ${dated_events} USING (account_id)
WHERE day >= '2025-05-02' AND feature_name IS NOT NULL
GROUP BY plan_tier, feature_name, plan_accounts
