-- uses: placed_feedback
SELECT 'campaign_unmapped' AS issue, campaign_id AS subject, count(*) AS row_count
FROM placed_feedback WHERE campaign_id IS NOT NULL AND product IS NULL GROUP BY ALL
UNION ALL SELECT 'campaign_without_feedback', campaign_id, 1
FROM campaign_product_mapping ANTI JOIN feedback_curated USING (campaign_id)
UNION ALL SELECT 'product_never_sold', product, count(*)
FROM campaign_product_mapping ANTI JOIN sales_curated USING (product) WHERE product IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'product_without_campaign', product, count(*)
FROM sales_curated ANTI JOIN campaign_product_mapping USING (product) WHERE product IS NOT NULL GROUP BY ALL
