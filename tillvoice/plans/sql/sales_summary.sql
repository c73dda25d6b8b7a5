SELECT date_trunc('month', sale_date)::DATE AS month, country, product, count(*) AS sale_count,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20, 2)) AS revenue
FROM sales_curated GROUP BY ALL
