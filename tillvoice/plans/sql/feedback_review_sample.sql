SELECT id, campaign_id, sentiment_label, comment, count(*) OVER stratum AS stratum_size,
       count(*) OVER stratum / least(count(*) OVER stratum, 5) AS sample_weight
FROM feedback_curated
WINDOW stratum AS (PARTITION BY campaign_id, sentiment_label)
QUALIFY row_number() OVER (stratum ORDER BY sha256(id::VARCHAR)) <= 5
