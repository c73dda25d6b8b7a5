SELECT id,
       CASE WHEN sentiment_score >= 0.05 THEN 'positive' WHEN sentiment_score <= -0.05 THEN 'negative'
            WHEN sentiment_score IS NOT NULL THEN 'neutral' END AS new_label,
       new_label IS DISTINCT FROM sentiment_label AS changed
FROM feedback_curated
