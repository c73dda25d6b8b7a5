-- uses: comments, profiles
SELECT id, stripped, detected,
       CASE WHEN detected IN ('en', 'fr', 'es', 'de', 'it', 'pt', 'ar', 'zh', 'ja', 'hi') THEN detected
            ELSE 'en' END AS lang
FROM comments LEFT JOIN (
    SELECT id, lang AS detected
    FROM (SELECT id, unnest(tokens) AS token FROM comments) JOIN profiles USING (token)
    GROUP BY id, lang HAVING sum(weight) > 0
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sum(weight) DESC, lang) = 1
) USING (id)
