-- uses: sample_codes
SELECT tag AS lang, count(*) AS samples, CASE WHEN tag <> '' THEN code ELSE 'en' END AS code
FROM sample_codes GROUP BY ALL
