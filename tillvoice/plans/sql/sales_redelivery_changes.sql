-- uses: typed_lines
WITH lines AS (
    SELECT r.* EXCLUDE (line_id), CASE WHEN is_stored THEN t.total_amount END AS amount
    FROM sales_raw r JOIN typed_lines t USING (line_id)
), spans AS (
    SELECT source_file, min(delivered_at) AS first_delivered_at, max(delivered_at) AS last_delivered_at
    FROM lines GROUP BY ALL HAVING first_delivered_at < last_delivered_at
), firsts AS (
    SELECT lines.* EXCLUDE (delivered_at) FROM lines NATURAL JOIN spans WHERE delivered_at = first_delivered_at
), lasts AS (
    SELECT lines.* EXCLUDE (delivered_at) FROM lines NATURAL JOIN spans WHERE delivered_at = last_delivered_at
), changes AS (
    SELECT *, 1 AS sign FROM (FROM lasts EXCEPT ALL FROM firsts)
    UNION ALL SELECT *, -1 FROM (FROM firsts EXCEPT ALL FROM lasts)
)
SELECT spans.*, count(*) FILTER (sign = 1) AS added_lines, count(*) FILTER (sign = -1) AS removed_lines,
       coalesce(sum(sign * amount), 0)::DECIMAL(20, 2) AS revenue_change
FROM spans LEFT JOIN changes USING (source_file) GROUP BY ALL
