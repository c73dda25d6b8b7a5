-- uses: comments
SELECT campaign_id,
       row_number() OVER (PARTITION BY campaign_id
                          ORDER BY negative_rows * positives - positive_rows * negatives DESC, token)::INT AS place,
       token, negative_rows, positive_rows, negative_rows / negatives - positive_rows / positives AS excess
FROM (SELECT campaign_id, token, count(DISTINCT id) FILTER (sentiment_label = 'negative') AS negative_rows,
             count(DISTINCT id) FILTER (sentiment_label = 'positive') AS positive_rows
      FROM (SELECT id, campaign_id, sentiment_label, unnest(tokens) AS token FROM comments) GROUP BY ALL)
JOIN (SELECT campaign_id, count(*) FILTER (sentiment_label = 'negative') AS negatives,
             greatest(count(*) FILTER (sentiment_label = 'positive'), 1) AS positives
      FROM comments GROUP BY ALL) USING (campaign_id)
WHERE negative_rows >= 2 AND negative_rows * positives > positive_rows * negatives
QUALIFY place <= 10
