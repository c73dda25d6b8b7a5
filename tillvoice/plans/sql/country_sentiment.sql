SELECT country, count(*) AS feedback_count, count(DISTINCT username) AS authors, avg(sentiment_score) AS mean_score,
       count(*) FILTER (sentiment_label = 'negative') AS negative_count
FROM feedback_curated LEFT JOIN (
    SELECT username, country FROM sales_curated WHERE country IS NOT NULL GROUP BY username, country
    QUALIFY row_number() OVER (PARTITION BY username ORDER BY count(*) DESC, country) = 1
) USING (username)
GROUP BY country
