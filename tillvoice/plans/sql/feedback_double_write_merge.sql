SELECT * FROM feedback_curated
WINDOW same AS (PARTITION BY username, feedback_date, campaign_id, comment)
QUALIFY sentiment_score IS NOT NULL
     OR count(*) FILTER (sentiment_score IS NULL) OVER (same ORDER BY id) > count(sentiment_score) OVER same
