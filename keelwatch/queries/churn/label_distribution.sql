WITH labels AS (
    SELECT churn_label, count(*) AS row_count FROM ${churn_features} GROUP BY ALL
),
totals AS (
    SELECT sum(row_count) AS n,
           ceil(n / 4) AS held_out,
           round(held_out * sum(row_count * churn_label) / n) AS held_out_churners
    FROM labels
)
SELECT churn_label, row_count,
       row_count / n AS share,
       if(churn_label = 1, held_out_churners, held_out - held_out_churners)::BIGINT AS test_rows,
       row_count - test_rows AS train_rows,
       (n - held_out) / nullif(2 * train_rows, 0) AS class_weight
FROM labels, totals
