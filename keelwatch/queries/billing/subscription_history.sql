WITH states AS (
    SELECT *,
           if(change_type = 'delete', json_array(),
              json_array(account_id, plan_tier, mrr, contract_status, renewal_date, payment_status))
               AS terms
    FROM ${subscription_states}
),
versions AS (
    SELECT * FROM states
    QUALIFY terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY subscription_id ORDER BY step)
)
SELECT * EXCLUDE (change_type, change_id, changed_at, step, terms),
       changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY subscription_id ORDER BY step) AS valid_to
FROM versions
QUALIFY change_type <> 'delete'
