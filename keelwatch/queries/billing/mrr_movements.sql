WITH months AS (
    SELECT DISTINCT date_trunc('month', changed_at)::DATE AS month_start FROM subscription_changes
),
states AS (
    SELECT *,
           if(change_type = 'delete' OR contract_status = 'Churned', 0, greatest(mrr, 0)) AS revenue
    FROM ${subscription_states}
),
compared AS (
    SELECT month_start, subscription_id,
           ifnull(arg_max(revenue, step) FILTER (ifnull(changed_at < month_start, true)), 0) AS was,
           ifnull(arg_max(revenue, step)
                      FILTER (ifnull(changed_at < month_start + INTERVAL 1 MONTH, true)), 0) AS now
    FROM months, states
    GROUP BY ALL
)
SELECT month_start,
       sum(was)::BIGINT AS opening_mrr,
       sum(if(was = 0, now, 0))::BIGINT AS new_mrr,
       sum(if(was > 0, greatest(now - was, 0), 0))::BIGINT AS expansion_mrr,
       sum(if(now > 0, greatest(was - now, 0), 0))::BIGINT AS contraction_mrr,
       sum(if(now = 0, was, 0))::BIGINT AS lost_mrr,
       sum(now)::BIGINT AS closing_mrr
FROM compared
GROUP BY ALL
