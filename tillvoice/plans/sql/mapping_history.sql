-- uses: mapping_states
SELECT campaign_id, (row_number() OVER w)::INT AS version, product, submitted_at AS valid_from,
       lead(submitted_at) OVER w AS valid_to
FROM (SELECT * FROM mapping_states
      WINDOW states AS (PARTITION BY campaign_id ORDER BY submitted_at NULLS FIRST)
      QUALIFY row_number() OVER states = 1 OR product IS DISTINCT FROM lag(product) OVER states)
WINDOW w AS (PARTITION BY campaign_id ORDER BY submitted_at NULLS FIRST)
