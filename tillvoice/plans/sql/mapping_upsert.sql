-- uses: mapping_states
SELECT s.campaign_id, s.product,
       CASE WHEN m.campaign_id IS NULL THEN 'inserted' WHEN s.product IS DISTINCT FROM m.product THEN 'updated'
            ELSE 'unchanged' END AS change
FROM mapping_states s LEFT JOIN campaign_product_mapping m ON s.campaign_id = m.campaign_id
QUALIFY row_number() OVER (PARTITION BY s.campaign_id ORDER BY submitted_at DESC NULLS LAST) = 1
