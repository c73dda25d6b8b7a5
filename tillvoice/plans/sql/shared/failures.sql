SELECT 'sales_suite' AS suite, 'sale_date' AS column_name, id, 'not_null' AS rule, NULL::VARCHAR AS bad_value,
       sale_date AS day
FROM sales_curated WHERE sale_date IS NULL
UNION ALL SELECT 'sales_suite', 'quantity', id, 'between', quantity::VARCHAR, sale_date
FROM sales_curated WHERE quantity < 1
UNION ALL SELECT 'sales_suite', 'total_amount', id, 'between', total_amount::VARCHAR, sale_date
FROM sales_curated WHERE total_amount < 0
UNION ALL SELECT 'feedback_suite', 'campaign_id', id, 'not_null', NULL, feedback_date
FROM feedback_curated WHERE campaign_id IS NULL
UNION ALL SELECT 'feedback_suite', 'sentiment_label', id, 'in_set', sentiment_label, feedback_date
FROM feedback_curated WHERE sentiment_label NOT IN ('positive', 'neutral', 'negative')
