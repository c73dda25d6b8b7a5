SELECT sample_id, lang AS tag, sample_text,
       CASE WHEN code IN ('zh-cn', 'zh-tw', 'zh-hans', 'zh-hant') THEN 'zh' ELSE code END AS code
FROM (SELECT *, regexp_replace(lower(lang), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS code
      FROM language_samples)
