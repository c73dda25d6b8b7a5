SELECT ['qcp', 'qc', 'qp', 'q', 'cp', 'c', 'p', 'all'][grouping(quarter, country, product) + 1] AS level,
       quarter, country, product, count(*) AS sale_count,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20, 2)) AS revenue, count(DISTINCT username) AS buyers
FROM (SELECT *, date_trunc('quarter', sale_date)::DATE AS quarter FROM sales_curated)
GROUP BY CUBE (quarter, country, product) HAVING count(*) > 0
