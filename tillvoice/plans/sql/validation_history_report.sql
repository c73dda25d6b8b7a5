-- uses: failures
WITH batches AS (
    SELECT suite, coalesce(strftime(day, '%Y-%m'), 'undated') AS batch_id, count(*) AS element_count, checks
    FROM (SELECT 'sales_suite' AS suite, sale_date AS day, 4::BIGINT AS checks FROM sales_curated
          UNION ALL SELECT 'feedback_suite', feedback_date, 3 FROM feedback_curated)
    GROUP BY ALL
), failed AS (
    SELECT suite, coalesce(strftime(day, '%Y-%m'), 'undated') AS batch_id,
           count(DISTINCT column_name) AS failed_checks, count(*) AS total
    FROM failures GROUP BY ALL
)
SELECT batches.*, checks - coalesce(failed_checks, 0) AS passed, total IS NULL AS success,
       coalesce(total, 0) AS unexpected_total,
       coalesce(total, 0) - lag(coalesce(total, 0)) OVER runs AS unexpected_change,
       lead(batch_id) OVER runs IS NULL AS is_latest
FROM batches LEFT JOIN failed USING (suite, batch_id)
WINDOW runs AS (PARTITION BY suite ORDER BY nullif(batch_id, 'undated') NULLS FIRST)
