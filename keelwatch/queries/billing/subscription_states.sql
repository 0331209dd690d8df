-- Snapshot rows and the changes that count, numbered in the order in which they took effect.
WITH states AS (
    SELECT *, 'snapshot' AS change_type FROM bronze_subscriptions
    UNION ALL BY NAME
    SELECT * FROM subscription_changes
    QUALIFY row_number() OVER (PARTITION BY subscription_id, changed_at ORDER BY change_id DESC) = 1
)
SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY changed_at NULLS FIRST) AS step
FROM states
