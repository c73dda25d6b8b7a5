SELECT lang, source_text,
       first(translated ORDER BY called_at, call_id) FILTER (translated IS NOT NULL) AS translated,
       min(called_at) FILTER (translated IS NOT NULL) AS answered_at,
       count(*) AS attempts,
       count(*) - count(translated) AS failures
FROM translation_calls GROUP BY lang, source_text
