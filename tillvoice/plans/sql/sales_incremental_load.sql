-- uses: typed_lines
SELECT line_id, source_file, username, sale_date, country, product, quantity, unit_price, total_amount
FROM typed_lines QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY source_file) AND is_stored
