SELECT account_id,
       count(*) // greatest(count(DISTINCT subscription_id), 1) AS master_rows,
       count(DISTINCT subscription_id) AS subscriptions,
       count(*) AS health_rows,
       sum(ifnull(arr, 0))::BIGINT AS reported_arr,
       max(ifnull(arr, 0)) AS single_arr,
       reported_arr - single_arr AS excess_arr
FROM ${clean_accounts}
LEFT JOIN bronze_subscriptions USING (account_id)
GROUP BY account_id
HAVING health_rows > 1
