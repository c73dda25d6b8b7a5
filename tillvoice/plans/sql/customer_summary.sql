SELECT username, count(sale_id) AS sale_count, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20, 2)) AS revenue,
       min(sale_date) AS first_sale, max(sale_date) AS last_sale,
       rank() OVER (ORDER BY coalesce(sum(total_amount), 0) DESC) AS revenue_rank,
       count(id) AS feedback_count, avg(sentiment_score) AS mean_score,
       first(sentiment_label ORDER BY feedback_date DESC, id DESC)
           FILTER (feedback_date IS NOT NULL AND sentiment_label IS NOT NULL) AS latest_label
FROM (SELECT id AS sale_id, username, sale_date, total_amount FROM sales_curated
      UNION ALL BY NAME SELECT * FROM feedback_curated)
WHERE username IS NOT NULL GROUP BY username
