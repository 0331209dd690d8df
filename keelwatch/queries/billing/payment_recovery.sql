WITH versions AS ${subscription_history},
unpaid AS (
    SELECT *, (lag(valid_to) OVER timeline = valid_from) IS NOT TRUE AS begins
    FROM versions
    WHERE payment_status IN ('Overdue', 'Failed')
    WINDOW timeline AS (PARTITION BY subscription_id ORDER BY valid_from NULLS FIRST)
),
numbered AS (
    SELECT *,
           count_if(begins) OVER (PARTITION BY subscription_id ORDER BY valid_from NULLS FIRST)
               ::INTEGER AS spell
    FROM unpaid
),
spells AS (
    SELECT subscription_id, spell,
           first(account_id) FILTER (begins) AS account_id,
           first(mrr) FILTER (begins) AS mrr,
           first(valid_from) FILTER (begins) AS started_at,
           last(valid_to ORDER BY valid_from NULLS FIRST) AS ended_at
    FROM numbered
    GROUP BY ALL
)
SELECT spells.*,
       (ended_at::DATE - started_at::DATE)::INTEGER AS unpaid_days,
       CASE WHEN ended_at IS NULL THEN 'open'
            WHEN next.subscription_id IS NULL OR next.contract_status = 'Churned' THEN 'lost'
            WHEN next.payment_status = 'Current' THEN 'recovered'
            ELSE 'unclear'
       END AS outcome
FROM spells
LEFT JOIN versions AS next
       ON next.subscription_id = spells.subscription_id AND next.valid_from = spells.ended_at
