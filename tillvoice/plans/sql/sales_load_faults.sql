-- uses: typed_lines
SELECT line_id, cell[1] AS column_name, nullif(cell[2], '') AS raw_value, cell[3] AS fault, is_stored AS line_stored
FROM (SELECT line_id, is_stored, unnest([
          ['quantity', r.quantity,
           CASE WHEN coalesce(r.quantity, '') = '' THEN 'missing' WHEN exact_quantity IS NULL THEN 'unreadable'
                WHEN exact_quantity <= 0 THEN 'not_positive' WHEN exact_quantity > 2147483647 THEN 'out_of_range' END],
          ['sale_date', r.sale_date, CASE WHEN r.sale_date <> '' AND t.sale_date IS NULL THEN 'unreadable' END],
          ['unit_price', r.unit_price, CASE WHEN r.unit_price <> '' AND t.unit_price IS NULL
                                            THEN if(numerals[2] IS NULL, 'unreadable', 'out_of_range') END],
          ['total_amount', r.total_amount, CASE WHEN r.total_amount <> '' AND t.total_amount IS NULL
                                                THEN if(numerals[3] IS NULL, 'unreadable', 'out_of_range') END],
          ['username', r.username, CASE WHEN length(r.username) > 255 THEN 'too_long' END],
          ['country', r.country, CASE WHEN length(r.country) > 100 THEN 'too_long' END],
          ['product', r.product, CASE WHEN length(r.product) > 255 THEN 'too_long' END]]) AS cell
      FROM sales_raw r JOIN typed_lines t USING (line_id))
WHERE fault IS NOT NULL
