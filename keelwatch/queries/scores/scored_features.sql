-- Scores, band, reason and action for each row of a table or subquery named `features`.
WITH points AS (
    SELECT *,
           if(total_users > 0, 40 * active_users_30d / total_users, 0)
               + 3.75 * least(adopted_features_30d, 8)
               + least(total_sessions_30d, 200) / 10
               - (least(greatest(login_recency_days, 7), 27) - 7) / 2 AS usage_points,
           100 - 3 * (greatest(ticket_count_30d, 5) - 5)
               - 8 * critical_tickets_30d
               - (greatest(avg_resolution_hours_30d, 24) - 24) / 10
               - 20 * (4.5 - least(avg_csat_30d, 4.5)) AS support_points,
           ifnull(MAP {'Active': 70, 'At Risk': 40, 'Churned': 0}[contract_status], 50)
               + ifnull(MAP {'Current': 30, 'Overdue': 10, 'Failed': 0}[payment_status], 20)
               - CASE WHEN days_to_renewal < 30 THEN 15
                      WHEN days_to_renewal < 60 THEN 8
                      WHEN days_to_renewal < 90 THEN 3
                      ELSE 0
                 END AS growth_points,
           70 * least(ifnull(tenure_days, 730), 730) / 730
               + ifnull(MAP {'Active': 30, 'At Risk': 10}[contract_status], 0)
               AS relationship_points
    FROM features
),
exact_scores AS (
    SELECT *, least(greatest(COLUMNS('(.+)_points'), 0), 100)::DECIMAL(18, 9) AS '\1_exact'
    FROM points
),
weighted AS (
    SELECT *,
           COLUMNS('(.+)_exact')::DOUBLE AS '\1_score',
           round(0.4 * usage_exact + 0.3 * support_exact
                 + 0.15 * (growth_exact + relationship_exact), 9) AS score,
           payment_status IN ('Overdue', 'Failed') AS unpaid,
           -- The reason and the action of the first of the six signs that have both.
           CASE WHEN unpaid THEN {
                    reason: 'Payment issue detected',
                    action: 'Engage billing contact; escalate to account manager'}
                WHEN active_users_30d = 0 THEN {
                    reason: 'No product activity in 30 days',
                    action: 'Schedule re-engagement call with champion'}
                WHEN login_recency_days > 30 THEN {
                    reason: 'Users not logging in recently',
                    action: 'Send personalised outreach with quick-win use cases'}
                WHEN adopted_features_30d <= 1 THEN {
                    reason: 'Low feature adoption',
                    action: 'Book feature enablement session'}
                WHEN critical_tickets_30d >= 3 THEN {
                    reason: 'High-severity support burden',
                    action: 'Coordinate support escalation review'}
                WHEN avg_csat_30d < 3 THEN {
                    reason: 'Low customer satisfaction',
                    action: 'Conduct executive business review'}
           END AS first_sign
    FROM exact_scores
)
SELECT *,
       score::DOUBLE AS raw_score,
       round(score, 1)::DOUBLE AS health_score,
       if(score < 40 OR unpaid OR (days_to_renewal <= 30 AND active_users_30d = 0), 'High',
          if(score < 65 OR days_to_renewal <= 60 OR contract_status = 'At Risk', 'Medium', 'Low'))
           AS churn_risk_band,
       coalesce(first_sign.reason,
                if(days_to_renewal <= 30 AND score < 60, 'Renewal at risk — low health', NULL),
                if(contract_status = 'At Risk', 'Contract flagged as at risk', NULL),
                'Healthy — no primary risk signal') AS risk_reason,
       coalesce(first_sign.action,
                if(days_to_renewal <= 60, 'Initiate renewal conversation with expansion offer',
                   'Continue regular cadence; share new feature updates')) AS next_best_action
FROM weighted
