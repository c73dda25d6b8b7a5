SELECT min(id) AS first_id, max(id) AS last_id, sale_date, product, count(*) AS copies,
       (total_amount * (count(*) - 1))::DECIMAL(20, 2) AS surplus_amount
FROM sales_curated
GROUP BY username, sale_date, country, product, quantity, unit_price, total_amount HAVING count(*) > 1
