SELECT account_id, account_name, segment, arr, health_score, churn_risk_band,
       rank() OVER (ORDER BY arr DESC) - 1 AS richer_rows,
       rank() OVER (ORDER BY health_score) - 1 AS weaker_rows
FROM ${account_health}
WHERE arr IS NOT NULL
QUALIFY 4 * greatest(richer_rows, weaker_rows) < count(*) OVER ()
