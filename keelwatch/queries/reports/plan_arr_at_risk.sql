WITH plans AS (
    SELECT plan_tier, sum(arr)::BIGINT AS arr_at_risk, count(*) AS accounts
    FROM ${account_health}
    WHERE churn_risk_band <> 'Low'
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY arr_at_risk DESC, plan_tier)::INTEGER AS position
FROM plans
