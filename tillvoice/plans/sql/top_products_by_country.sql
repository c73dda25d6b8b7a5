SELECT country, month, row_number() OVER (PARTITION BY country, month ORDER BY revenue DESC, product)::INT AS place,
       product, revenue, CASE WHEN total > 0 THEN revenue::DOUBLE / total END AS revenue_share
FROM (SELECT *, sum(revenue) OVER (PARTITION BY country, month) AS total
      FROM (SELECT country, date_trunc('month', sale_date)::DATE AS month, product,
                   sum(total_amount)::DECIMAL(20, 2) AS revenue
            FROM sales_curated
            WHERE sale_date IS NOT NULL AND country IS NOT NULL AND product IS NOT NULL AND total_amount IS NOT NULL
            GROUP BY ALL))
QUALIFY place <= 5
