-- uses: placed_feedback
WITH moods AS (
    SELECT product, date_trunc('week', feedback_date)::DATE AS week, round(avg(sentiment_score), 13) AS mood
    FROM placed_feedback
    WHERE product IS NOT NULL AND feedback_date IS NOT NULL AND sentiment_score IS NOT NULL GROUP BY ALL
), points AS (
    SELECT product, week, mood,
           coalesce(sum(total_amount) FILTER (sale_date - week BETWEEN 0 AND 6), 0) AS same,
           coalesce(sum(total_amount) FILTER (sale_date - week BETWEEN 7 AND 13), 0) AS later
    FROM moods LEFT JOIN sales_curated USING (product) GROUP BY ALL
)
SELECT product, count(*) AS weeks,
       CASE WHEN weeks >= 3 AND count(DISTINCT mood) > 1 AND count(DISTINCT same) > 1
            THEN corr(mood, same) END AS same_week,
       CASE WHEN weeks >= 3 AND count(DISTINCT mood) > 1 AND count(DISTINCT later) > 1
            THEN corr(mood, later) END AS next_week
FROM points GROUP BY product
