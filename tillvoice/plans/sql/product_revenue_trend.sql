SELECT d.product, d.sale_date,
       coalesce(sum(total_amount) FILTER (s.sale_date = d.sale_date), 0)::DECIMAL(20, 2) AS revenue,
       coalesce(sum(total_amount) FILTER (d.sale_date - s.sale_date <= 6), 0)::DECIMAL(20, 2) AS revenue_7d,
       coalesce(sum(total_amount) FILTER (d.sale_date - s.sale_date BETWEEN 7 AND 13), 0)::DECIMAL(20, 2)
           AS previous_7d,
       coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS running_revenue
FROM (SELECT DISTINCT product, sale_date FROM sales_curated) d
JOIN sales_curated s ON s.product = d.product AND s.sale_date <= d.sale_date
GROUP BY ALL
