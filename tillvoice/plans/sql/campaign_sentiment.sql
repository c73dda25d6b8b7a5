SELECT campaign_id, date_trunc('week', feedback_date)::DATE AS week, count(*) AS feedback_count,
       count(sentiment_score) AS scored_count, avg(sentiment_score) AS mean_score,
       count(*) FILTER (sentiment_label = 'positive') AS positive_count,
       count(*) FILTER (sentiment_label = 'neutral') AS neutral_count,
       count(*) FILTER (sentiment_label = 'negative') AS negative_count,
       count(*) FILTER (coalesce(sentiment_label, '') NOT IN ('positive', 'neutral', 'negative')) AS other_count
FROM feedback_curated GROUP BY ALL
