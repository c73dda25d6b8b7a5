WITH bought AS (
    SELECT *, date_trunc('month', min(sale_date) OVER (PARTITION BY username))::DATE AS cohort_month
    FROM sales_curated WHERE username IS NOT NULL AND sale_date IS NOT NULL
), sizes AS (SELECT cohort_month, count(DISTINCT username) AS cohort_size FROM bought GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, sale_date)::INT AS months_since,
       count(DISTINCT username) AS customers, cohort_size, count(DISTINCT username) / cohort_size AS retention,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20, 2)) AS revenue
FROM bought JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
