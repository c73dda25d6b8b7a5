-- uses: languages, answers
SELECT id, lang, CASE WHEN usable THEN answer ELSE nullif(stripped, '') END AS comment_en,
       usable OR (lang = 'en' AND stripped <> '') AS translated_ok,
       CASE WHEN lang = 'en' THEN 'vader_en' WHEN usable THEN 'vader_translated'
            ELSE 'vader_fallback' END AS sentiment_method
FROM (SELECT l.*,
             regexp_replace(translated, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS answer,
             coalesce(l.lang <> 'en' AND answer <> '' AND lower(answer) <> lower(stripped), false) AS usable
      FROM languages l LEFT JOIN answers a ON a.lang = l.lang AND source_text = stripped)
