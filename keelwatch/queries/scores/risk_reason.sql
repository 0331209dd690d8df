SELECT account_id, risk_reason
FROM ${scored_accounts}
