-- uses: placed_feedback
SELECT f.id, f.product, s.id AS sale_id, (feedback_date - sale_date)::INT AS days_since
FROM placed_feedback f
LEFT JOIN sales_curated s ON s.username = f.username AND s.product = f.product AND sale_date <= feedback_date
QUALIFY row_number() OVER (PARTITION BY f.id ORDER BY sale_date DESC, s.id DESC) = 1
