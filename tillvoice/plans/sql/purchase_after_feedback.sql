SELECT campaign_id, sentiment_label, count(DISTINCT f.id) AS feedback_count,
       count(DISTINCT f.id) FILTER (s.id IS NOT NULL) AS returned_count,
       coalesce(sum(total_amount), 0)::DECIMAL(30, 2) AS revenue_30d
FROM feedback_curated f
LEFT JOIN sales_curated s ON s.username = f.username AND sale_date > feedback_date AND sale_date <= feedback_date + 30
WHERE f.username IS NOT NULL AND feedback_date IS NOT NULL
GROUP BY ALL
