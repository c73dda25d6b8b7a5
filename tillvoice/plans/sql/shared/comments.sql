SELECT *,
       coalesce(regexp_replace(comment, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'), '')
           AS stripped,
       regexp_extract_all(lower(comment),
           '[\p{Han}\p{Hiragana}\p{Katakana}]|(?:[^\PL\p{Han}\p{Hiragana}\p{Katakana}]|\pM)+') AS tokens
FROM feedback_curated
