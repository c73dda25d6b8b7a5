-- uses: languages, answers
SELECT l.lang, stripped AS source_text, coalesce(attempts, 0) AS attempts, count(*) AS waiting_rows
FROM languages l LEFT JOIN answers a ON a.lang = l.lang AND a.source_text = stripped
WHERE l.lang <> 'en' AND translated IS NULL AND coalesce(a.attempts, 0) < 3
GROUP BY ALL
