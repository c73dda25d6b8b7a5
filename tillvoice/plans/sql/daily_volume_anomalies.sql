WITH days AS (
    SELECT 'sales_curated' AS table_name, sale_date AS day, count(*) AS n FROM sales_curated GROUP BY ALL
    UNION ALL SELECT 'feedback_curated', feedback_date, count(*) FROM feedback_curated GROUP BY ALL
), calendar AS (
    SELECT table_name, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM days GROUP BY table_name
), compared AS (
    SELECT table_name, day, row_count,
           list_median([lag(row_count, 7, 0) OVER w, lag(row_count, 14, 0) OVER w,
                        lag(row_count, 21, 0) OVER w, lag(row_count, 28, 0) OVER w])::DOUBLE AS baseline
    FROM (SELECT *, coalesce(n, 0) AS row_count FROM calendar LEFT JOIN days USING (table_name, day))
    WINDOW w AS (PARTITION BY table_name ORDER BY day)
)
SELECT *, CASE WHEN row_count < baseline THEN 'drop' ELSE 'spike' END AS kind
FROM compared WHERE baseline > 0 AND (row_count < 0.5 * baseline OR row_count > 1.5 * baseline)
