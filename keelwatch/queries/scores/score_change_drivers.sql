WITH means AS (
    SELECT account_id, as_of_date, avg(COLUMNS('_score$')) FROM ${health_backfill} GROUP BY ALL
),
changes AS (
    SELECT account_id,
           0.40 * (later.usage_score - earlier.usage_score) AS usage_change,
           0.30 * (later.support_score - earlier.support_score) AS support_change,
           0.15 * (later.growth_score - earlier.growth_score) AS growth_change,
           0.15 * (later.relationship_score - earlier.relationship_score) AS relationship_change,
           usage_change + support_change + growth_change + relationship_change AS total_change
    FROM means AS later
    JOIN means AS earlier USING (account_id)
    WHERE later.as_of_date = '2025-06-01' AND earlier.as_of_date = '2025-05-25'
),
rounded AS (
    SELECT account_id, round(COLUMNS('_change$')::DECIMAL(18, 12), 6)::DOUBLE FROM changes
)
SELECT *,
       CASE least(usage_change, support_change, growth_change, relationship_change)
           WHEN usage_change THEN 'usage'
           WHEN support_change THEN 'support'
           WHEN growth_change THEN 'growth'
           ELSE 'relationship'
       END AS main_driver
FROM rounded
WHERE total_change <= -5
