SELECT campaign_id, product, NULL::TIMESTAMPTZ AS submitted_at FROM campaign_product_mapping
UNION ALL
SELECT campaign_id, product, submitted_at FROM mapping_submissions
WHERE length(campaign_id) <= 50 AND coalesce(length(product), 0) <= 255
QUALIFY row_number() OVER (PARTITION BY campaign_id, submitted_at ORDER BY submission_id DESC) = 1
