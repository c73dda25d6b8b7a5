SELECT id, f.campaign_id, feedback_date, sentiment_score, sentiment_label, product, m.campaign_id IS NOT NULL AS mapped
FROM feedback_curated f LEFT JOIN campaign_product_mapping m ON f.campaign_id = m.campaign_id
