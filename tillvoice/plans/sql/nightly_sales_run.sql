-- uses: typed_lines
SELECT stage, count(is_new) AS sales_count, count(is_new) - count(sale_date) AS null_sale_date,
       count(*) FILTER (quantity <= 0) AS bad_quantity, count(*) FILTER (total_amount < 0) AS negative_total,
       null_sale_date + bad_quantity + negative_total = 0 AS success
FROM (VALUES ('before'), ('after')) stages(stage)
LEFT JOIN (SELECT false AS is_new, sale_date, quantity, total_amount FROM sales_curated
           UNION ALL SELECT true, sale_date, quantity, total_amount FROM typed_lines WHERE is_stored)
    ON stage = 'after' OR NOT is_new
GROUP BY stage
