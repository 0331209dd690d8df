WITH features AS ${account_features}
SELECT * FROM ${scored_features}
