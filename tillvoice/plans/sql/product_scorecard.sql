-- uses: placed_feedback
SELECT product, count(sale_id) AS sale_count, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20, 2)) AS revenue,
       count(id) AS feedback_count, avg(sentiment_score) AS mean_score,
       count(*) FILTER (sentiment_label = 'positive') AS positive_count,
       count(*) FILTER (sentiment_label = 'neutral') AS neutral_count,
       count(*) FILTER (sentiment_label = 'negative') AS negative_count
FROM (SELECT id AS sale_id, product, quantity, total_amount FROM sales_curated
      UNION ALL BY NAME SELECT * FROM placed_feedback)
GROUP BY product
