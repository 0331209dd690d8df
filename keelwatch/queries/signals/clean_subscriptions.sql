SELECT * EXCLUDE (subscription_id, renewal_day) REPLACE (renewal_day AS renewal_date)
FROM ${dated_subscriptions}
WHERE account_id IS NOT NULL
