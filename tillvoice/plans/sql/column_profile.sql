WITH cells AS (
    SELECT 'sales_curated' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM sales_curated)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'feedback_curated', *
    FROM (SELECT COLUMNS(*)::VARCHAR
          FROM (SELECT * REPLACE (if(sentiment_score = 0, 0, sentiment_score) AS sentiment_score)
                FROM feedback_curated))
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), counts AS (
    SELECT *, count(*) AS copies,
           CASE WHEN column_name IN ('username', 'country', 'product', 'campaign_id', 'comment', 'sentiment_label')
                THEN length(cell)::INT END AS size
    FROM cells GROUP BY ALL
)
SELECT table_name, column_name, sum(copies)::BIGINT AS row_count,
       coalesce(sum(copies) FILTER (cell IS NULL), 0)::BIGINT AS null_count, count(cell) AS distinct_count,
       coalesce(max(copies) FILTER (cell IS NOT NULL), 0) AS top_count, min(size) AS min_length, max(size) AS max_length
FROM counts GROUP BY ALL
