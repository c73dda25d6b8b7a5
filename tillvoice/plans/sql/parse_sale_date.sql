-- uses: typed_lines
SELECT line_id, r.sale_date, t.sale_date AS parsed FROM sales_raw r JOIN typed_lines t USING (line_id)
