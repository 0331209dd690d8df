SELECT * EXCLUDE (change_type, change_id, changed_at, step)
FROM ${subscription_states}
QUALIFY step = max(step) OVER (PARTITION BY subscription_id) AND change_type <> 'delete'
