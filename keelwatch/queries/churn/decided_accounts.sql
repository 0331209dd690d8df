-- Each scored account with its worst score and its latest settled renewal decision.
WITH outcomes AS (
    SELECT account_id, churned, date_trunc('quarter', decided_on)::DATE AS quarter_start
    FROM renewal_outcomes
    WHERE churned IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id
                               ORDER BY decided_on DESC, outcome_id DESC) = 1
)
SELECT quarter_start, account_id, churned,
       min(health_score) AS score, bool_or(churn_risk_band = 'High') AS flagged
FROM ${account_health}
JOIN outcomes USING (account_id)
GROUP BY ALL
