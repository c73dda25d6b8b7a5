-- uses: typed_lines
SELECT sale_date, country, count(*) AS sale_count, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20, 2)) AS revenue
FROM typed_lines WHERE is_stored GROUP BY ALL
