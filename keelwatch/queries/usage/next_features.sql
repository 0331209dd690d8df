SELECT account_id, plans.plan_tier, feature_name, adopting_accounts AS peers_using
FROM (SELECT DISTINCT account_id, plan_tier FROM ${clean_accounts}) AS plans
JOIN ${feature_adoption_by_plan} AS reach ON reach.plan_tier IS NOT DISTINCT FROM plans.plan_tier
ANTI JOIN (SELECT * FROM ${dated_events} WHERE day >= '2025-05-02') USING (account_id, feature_name)
QUALIFY row_number() OVER (PARTITION BY account_id, plans.plan_tier
                           ORDER BY peers_using DESC, feature_name) = 1
