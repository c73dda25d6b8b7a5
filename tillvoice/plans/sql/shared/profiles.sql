-- uses: sample_codes
SELECT code AS lang, token, count(*) AS occurrences,
       CAST(1000 * count(*) // sum(count(*)) OVER (PARTITION BY token) AS BIGINT) AS weight
FROM (SELECT code, unnest(regexp_extract_all(lower(sample_text),
          '[\p{Han}\p{Hiragana}\p{Katakana}]|(?:[^\PL\p{Han}\p{Hiragana}\p{Katakana}]|\pM)+')) AS token
      FROM sample_codes WHERE code <> '')
GROUP BY code, token
