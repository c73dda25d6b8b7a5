SELECT * FROM feedback_curated LEFT JOIN campaign_product_mapping USING (campaign_id)
