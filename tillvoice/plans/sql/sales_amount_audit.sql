SELECT id, (quantity * unit_price::DECIMAL(22, 2))::DECIMAL(22, 2) AS expected_amount,
       (total_amount - expected_amount)::DECIMAL(22, 2) AS difference,
       CASE WHEN total_amount = -expected_amount THEN 'sign' WHEN abs(difference) = 0.01 THEN 'rounding'
            WHEN difference < 0 THEN 'under' ELSE 'over' END AS kind
FROM sales_curated WHERE difference <> 0
