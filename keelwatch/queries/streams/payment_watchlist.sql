SELECT subscription_id, account_id, mrr, payment_status, changed_at AS last_changed_at
FROM ${subscription_states}
QUALIFY step = max(step) OVER (PARTITION BY subscription_id)
    AND change_type <> 'delete' AND payment_status IN ('Overdue', 'Failed')
