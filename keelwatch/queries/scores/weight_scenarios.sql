WITH rescored AS (
    SELECT *,
           round(0.01 * (usage_pct * usage_exact + support_pct * support_exact
                         + growth_pct * growth_exact + relationship_pct * relationship_exact), 9)
               AS new_score
    FROM ${scored_accounts}, score_weights
)
SELECT scenario,
       churn_risk_band AS current_band,
       if(new_score < high_below OR unpaid OR (days_to_renewal <= 30 AND active_users_30d = 0),
          'High',
          if(new_score < medium_below OR days_to_renewal <= 60 OR contract_status = 'At Risk',
             'Medium', 'Low')) AS new_band,
       count(*) AS accounts,
       sum(ifnull(arr, 0))::BIGINT AS total_arr,
       avg(new_score) AS avg_new_score
FROM rescored
GROUP BY ALL
