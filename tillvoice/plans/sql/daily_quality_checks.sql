SELECT sales_count, feedback_count, null_sale_date, bad_quantity, null_feedback_date, null_comment
FROM (SELECT count(*) AS sales_count, count(*) - count(sale_date) AS null_sale_date,
             count(*) FILTER (quantity <= 0) AS bad_quantity
      FROM sales_curated)
POSITIONAL JOIN (SELECT count(*) AS feedback_count, count(*) - count(feedback_date) AS null_feedback_date,
                        count(*) - count(nullif(comment, '')) AS null_comment
                 FROM feedback_curated)
