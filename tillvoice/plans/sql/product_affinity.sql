WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS baskets
    FROM (SELECT DISTINCT username, sale_date, product FROM sales_curated
          WHERE username <> 'guest' AND sale_date IS NOT NULL AND product IS NOT NULL)
)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS baskets_both,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT (username, sale_date)) FROM items) / (a.baskets * b.baskets) AS lift
FROM items a JOIN items b ON a.username = b.username AND a.sale_date = b.sale_date AND a.product < b.product
GROUP BY a.product, b.product, a.baskets, b.baskets HAVING count(*) >= 2
