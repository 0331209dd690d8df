WITH bands AS (
    SELECT account_id,
           arg_min(churn_risk_band, list_position(['High', 'Medium', 'Low'], churn_risk_band))
               AS churn_risk_band
    FROM ${account_health}
    GROUP BY ALL
),
opening AS (
    SELECT account_id, sum(mrr) AS was
    FROM bronze_subscriptions
    WHERE mrr > 0 AND contract_status IS DISTINCT FROM 'Churned'
    GROUP BY ALL
),
closing AS (
    SELECT account_id, sum(mrr) AS now
    FROM ${merge_subscription_changes}
    WHERE mrr > 0 AND contract_status IS DISTINCT FROM 'Churned'
    GROUP BY ALL
)
SELECT churn_risk_band,
       count(*) AS accounts,
       count(*) - count(now) AS lost_accounts,
       sum(was)::BIGINT AS opening_mrr,
       sum(ifnull(now, 0))::BIGINT AS closing_mrr,
       100 * sum(least(was, ifnull(now, 0))) / opening_mrr AS gross_retention_pct,
       100 * closing_mrr / opening_mrr AS net_retention_pct
FROM bands
JOIN opening USING (account_id)
LEFT JOIN closing USING (account_id)
GROUP BY churn_risk_band
