-- uses: typed_lines
SELECT line_id, unit_price, total_amount FROM typed_lines
