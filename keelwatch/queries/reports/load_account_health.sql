SELECT rank() OVER (ORDER BY health_score, account_id) AS position, * EXCLUDE (tenure_days)
FROM ${account_health}
