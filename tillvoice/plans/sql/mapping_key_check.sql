SELECT submission_id, campaign_id,
       CASE WHEN campaign_id IS NULL THEN 'null_key' WHEN too_long THEN 'too_long'
            WHEN campaign_id IN (SELECT campaign_id FROM campaign_product_mapping) THEN 'already_stored'
            WHEN row_number() OVER (PARTITION BY campaign_id, too_long ORDER BY submission_id) > 1 THEN 'repeated'
            ELSE 'inserted' END AS status
FROM (SELECT *, length(campaign_id) > 50 OR coalesce(length(product), 0) > 255 AS too_long FROM mapping_submissions)
