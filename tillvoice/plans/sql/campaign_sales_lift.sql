WITH peaks AS (
    SELECT campaign_id, product, feedback_date AS peak_date
    FROM feedback_curated JOIN campaign_product_mapping USING (campaign_id)
    WHERE product IS NOT NULL AND feedback_date IS NOT NULL
    GROUP BY campaign_id, product, feedback_date
    QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY count(*) DESC, feedback_date) = 1
), near AS (
    SELECT p.*, total_amount, p.product IS NOT DISTINCT FROM s.product AS own, sale_date < peak_date AS early
    FROM peaks p LEFT JOIN sales_curated s ON sale_date BETWEEN peak_date - 14 AND peak_date + 13
), sums AS (
    SELECT campaign_id, product, peak_date,
           coalesce(sum(total_amount) FILTER (own AND early), 0)::DECIMAL(20, 2) AS revenue_before,
           coalesce(sum(total_amount) FILTER (own AND NOT early), 0)::DECIMAL(20, 2) AS revenue_after,
           coalesce(sum(total_amount) FILTER (NOT own AND early), 0)::DECIMAL(20, 2) AS other_before,
           coalesce(sum(total_amount) FILTER (NOT own AND NOT early), 0)::DECIMAL(20, 2) AS other_after
    FROM near GROUP BY ALL
)
SELECT *, CASE WHEN revenue_before > 0 AND other_before > 0 AND other_after > 0
               THEN (revenue_after::DOUBLE / revenue_before) / (other_after::DOUBLE / other_before) END AS lift
FROM sums
