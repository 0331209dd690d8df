WITH counts AS (
    SELECT view_name, segment, churn_risk_band,
           count(*) AS accounts,
           (sum(count(*)) OVER (PARTITION BY view_name, segment))::BIGINT AS segment_total
    FROM ${view_accounts}
    WHERE segment IS NOT NULL
    GROUP BY view_name, segment, churn_risk_band
)
SELECT *,
       dense_rank() OVER (PARTITION BY view_name ORDER BY segment_total DESC, segment)::INTEGER
           AS segment_position
FROM counts
