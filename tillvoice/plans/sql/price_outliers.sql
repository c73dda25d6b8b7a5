WITH priced AS (SELECT id, product, unit_price FROM sales_curated WHERE unit_price > 0)
SELECT * FROM priced
JOIN (SELECT product, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
      FROM priced GROUP BY ALL) USING (product)
WHERE unit_price > 5 * median_price OR 5 * unit_price < median_price
