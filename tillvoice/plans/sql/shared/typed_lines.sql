SELECT line_id, source_file, delivered_at,
       nullif(username, '') AS username,
       CASE WHEN regexp_full_match(sale_date, '\d{4}-\d\d-\d\d') THEN try_cast(sale_date AS DATE) END AS sale_date,
       nullif(country, '') AS country,
       nullif(product, '') AS product,
       try_cast(numerals[1] AS DOUBLE) AS exact_quantity,
       try_cast(trunc(exact_quantity) AS INTEGER) AS quantity,
       try_cast(round(try_cast(numerals[2] AS DECIMAL(38, 12)), 2) AS DECIMAL(10, 2)) AS unit_price,
       try_cast(round(try_cast(numerals[3] AS DECIMAL(38, 12)), 2) AS DECIMAL(10, 2)) AS total_amount,
       numerals,
       coalesce(exact_quantity > 0 AND exact_quantity <= 2147483647, false)
           AND NOT coalesce(length(username) > 255 OR length(product) > 255 OR length(country) > 100, false)
           AS is_stored
FROM (SELECT *, [CASE WHEN regexp_full_match(cell, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN cell END
                 FOR cell IN [quantity, unit_price, total_amount]] AS numerals
      FROM sales_raw)
