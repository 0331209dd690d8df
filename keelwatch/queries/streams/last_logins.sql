SELECT user_id,
       max(greatest(login_day, day)) AS last_login_date,
       ifnull(last_login_date >= '2025-05-02', false) AS active_30d
FROM ${dated_users}
LEFT JOIN (SELECT * FROM ${dated_events} WHERE event_type = 'login') USING (user_id)
GROUP BY user_id
