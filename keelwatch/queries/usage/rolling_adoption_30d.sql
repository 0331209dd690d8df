SELECT account_id,
       trend_date AS as_of_date,
       count(*) AS events_30d,
       count(DISTINCT feature_name) AS adopted_features_30d,
       count(DISTINCT user_id) AS event_users_30d
FROM ${dated_events}
JOIN ${trend_dates} ON day BETWEEN trend_date - 30 AND trend_date
WHERE account_id IS NOT NULL
GROUP BY ALL
