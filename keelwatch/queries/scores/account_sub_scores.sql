SELECT account_id, usage_score, support_score, growth_score, relationship_score
FROM ${scored_accounts}
