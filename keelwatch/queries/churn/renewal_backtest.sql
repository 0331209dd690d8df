WITH decided AS ${decided_accounts},
areas AS (
    SELECT quarter_start, avg((sign(stayer.score - leaver.score) + 1) / 2) AS auc
    FROM decided AS leaver
    JOIN decided AS stayer USING (quarter_start)
    WHERE leaver.churned AND NOT stayer.churned
    GROUP BY ALL
)
SELECT quarter_start,
       count(*) AS accounts,
       count(*) FILTER (churned) AS churned_accounts,
       count(*) FILTER (flagged) AS flagged_accounts,
       ifnull(avg(churned::INTEGER) FILTER (flagged), 0) AS precision_score,
       ifnull(avg(flagged::INTEGER) FILTER (churned), 0) AS recall_score,
       auc
FROM decided
LEFT JOIN areas USING (quarter_start)
GROUP BY ALL
