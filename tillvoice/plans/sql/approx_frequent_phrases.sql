-- uses: comments
SELECT phrase, count(*) AS occurrences
FROM (SELECT unnest([tokens[i] || ' ' || tokens[i + 1] FOR i IN range(1, len(tokens))]) AS phrase
      FROM comments WHERE sentiment_label = 'negative')
GROUP BY phrase QUALIFY count(*) >= 0.0015 * sum(count(*)) OVER ()
