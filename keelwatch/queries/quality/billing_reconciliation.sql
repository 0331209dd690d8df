WITH pairs AS (
    SELECT account_id,
           count(DISTINCT subscription_id) AS subscriptions,
           bool_or(master.plan_tier <> billed.plan_tier) AS plan_differs,
           bool_or(round_even(arr / 12, 0) <> mrr) AS mrr_differs,
           bool_or(master.renewal_day <> billed.renewal_day) AS renewal_differs
    FROM ${dated_accounts} AS master
    LEFT JOIN ${dated_subscriptions} AS billed USING (account_id)
    WHERE account_id IS NOT NULL
    GROUP BY ALL
),
issues AS (
    SELECT *,
           unnest(['no_subscription', 'several_subscriptions', 'plan_differs', 'mrr_differs',
                   'renewal_differs']) AS issue,
           unnest([subscriptions = 0, subscriptions > 1, plan_differs, mrr_differs,
                   renewal_differs]) AS applies
    FROM pairs
)
SELECT account_id, issue, subscriptions FROM issues WHERE applies
