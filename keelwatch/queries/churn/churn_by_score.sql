WITH decided AS ${decided_accounts},
ranges AS (
    SELECT DISTINCT 10 * floor(score / 10)::INTEGER AS score_from FROM decided
)
SELECT score_from,
       score_from + 10 AS score_below,
       count(*) FILTER (score >= score_from) AS accounts,
       count(*) FILTER (score >= score_from AND churned) AS churned_accounts,
       churned_accounts / accounts AS churn_rate,
       avg(churned::INTEGER) AS precision_below,
       ifnull(count(*) FILTER (churned) / (SELECT nullif(sum(churned::INTEGER), 0) FROM decided), 0)
           AS recall_below
FROM ranges
JOIN decided ON score < score_from + 10
GROUP BY score_from
