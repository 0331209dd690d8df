SELECT account_id, csm_name, next_best_action
FROM ${scored_accounts}
