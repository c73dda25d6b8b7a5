-- uses: sample_codes
SELECT sample_id, code, code IN ('en', 'fr', 'es', 'de', 'it', 'pt', 'ar', 'zh', 'ja', 'hi') AS supported,
       CASE WHEN supported AND regexp_matches(sample_text, '[^\t-\r\x1c-\x1f\x85\pZ]') THEN code
            ELSE 'en' END AS effective_lang
FROM (SELECT * REPLACE (CASE WHEN tag <> '' THEN code ELSE 'en' END AS code) FROM sample_codes)
