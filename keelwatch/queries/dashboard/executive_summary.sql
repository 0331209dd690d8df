WITH figures AS (
    SELECT view_name,
           count(account_id) AS accounts,
           ifnull(sum(arr), 0)::BIGINT AS revenue,
           round_even(avg(round(health_score * 10)), 0) / 10 AS score,
           count(*) FILTER (churn_risk_band = 'High') AS high,
           round_even(100 * high / count(*), 0)::INTEGER AS share,
           ifnull(sum(arr) FILTER (churn_risk_band <> 'Low'), 0)::BIGINT AS exposure,
           count(*) FILTER (active_users_30d = 0) AS idle,
           count(*) FILTER (payment_status IN ('Overdue', 'Failed')) AS unpaid
    FROM dashboard_views
    LEFT JOIN ${view_accounts} USING (view_name)
    GROUP BY view_name
)
-- The sentences of the summary, in Markdown.
SELECT view_name,
       if(accounts = 0, 'No accounts match the current filters.', concat_ws(
           '  ' || chr(10),
           format('**{} accounts** with **${:,}** in ARR are in scope.', accounts, revenue),
           format('Average health score is **{:.1f} / 100**.', score),
           if(high > 0, format('**{} accounts** ({}%) are High Risk, representing **${:,}** '
                               || 'in ARR exposure.', high, share, exposure), NULL),
           if(idle > 0, format('**{} {}** had zero product activity in the last 30 days.',
                               idle, if(idle = 1, 'account', 'accounts')), NULL),
           if(unpaid > 0, format('**{} {} an overdue or failed payment.',
                                 unpaid, if(unpaid = 1, 'account** has', 'accounts** have')), NULL),
           if(high = 0, 'No accounts are currently flagged as High Risk in this view.', NULL)
       )) AS summary
FROM figures
