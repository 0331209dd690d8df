WITH weeks AS (
    SELECT DATE '2025-06-01' - 7 * back::INTEGER AS as_of_date FROM range(13) AS steps (back)
),
past_events AS (
    SELECT * FROM weeks JOIN ${dated_events} ON day <= as_of_date
),
activity AS (
    SELECT as_of_date, account_id,
           count(DISTINCT user_id) AS users,
           count(DISTINCT user_id) FILTER (age <= 30) AS active,
           min(age) AS recency
    FROM (
        SELECT *, as_of_date - greatest(if(login_day <= as_of_date, login_day, NULL), seen) AS age
        FROM weeks
        JOIN ${dated_users} ON ifnull(created_day <= as_of_date, true)
        LEFT JOIN (SELECT as_of_date, user_id, max(day) AS seen FROM past_events GROUP BY ALL)
            USING (as_of_date, user_id)
    )
    GROUP BY ALL
),
adoption AS (
    SELECT as_of_date, account_id, count(DISTINCT feature_name) AS breadth, count(*) AS volume
    FROM past_events
    WHERE as_of_date - day <= 30
    GROUP BY ALL
),
support AS (
    SELECT as_of_date, account_id,
           count(*) AS tickets,
           count(*) FILTER (severity IN ('P1', 'P2')) AS critical,
           round(avg(resolution_hours)::DECIMAL(30, 9), 1)::DOUBLE AS hours,
           round(avg(csat)::DECIMAL(30, 9), 2)::DOUBLE AS satisfaction
    FROM weeks
    JOIN ${dated_tickets} ON as_of_date - day BETWEEN 0 AND 30
    GROUP BY ALL
),
features AS (
    SELECT as_of_date, account_id, arr, contract_status, payment_status,
           accounts.renewal_date - as_of_date AS days_to_renewal,
           as_of_date - start_date AS tenure_days,
           ifnull(users, 0) AS total_users,
           ifnull(active, 0) AS active_users_30d,
           ifnull(recency, 90) AS login_recency_days,
           ifnull(breadth, 0) AS adopted_features_30d,
           ifnull(volume, 0) AS total_sessions_30d,
           ifnull(tickets, 0) AS ticket_count_30d,
           ifnull(critical, 0) AS critical_tickets_30d,
           ifnull(hours, 0) AS avg_resolution_hours_30d,
           ifnull(satisfaction, 3) AS avg_csat_30d
    FROM weeks
    JOIN ${clean_accounts} AS accounts ON ifnull(start_date <= as_of_date, true)
    LEFT JOIN ${clean_subscriptions} USING (account_id)
    LEFT JOIN activity USING (as_of_date, account_id)
    LEFT JOIN adoption USING (as_of_date, account_id)
    LEFT JOIN support USING (as_of_date, account_id)
)
SELECT as_of_date, account_id, arr, usage_score, support_score, growth_score, relationship_score,
       health_score, churn_risk_band
FROM ${scored_features}
