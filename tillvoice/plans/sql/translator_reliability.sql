SELECT lang, date_trunc('month', make_timestamp(epoch_us(called_at)))::DATE AS month, count(*) AS calls,
       count(*) FILTER (answer IS NULL) AS failed_calls,
       count(*) FILTER (answer = '') AS empty_calls,
       count(*) FILTER (answer <> '' AND answer = asked) AS echoed_calls,
       count(*) FILTER (answer <> '' AND answer <> asked) AS usable_calls,
       count(DISTINCT source_text) AS distinct_texts
FROM (SELECT *,
          lower(regexp_replace(translated, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) AS answer,
          lower(regexp_replace(source_text, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) AS asked
      FROM translation_calls)
GROUP BY ALL
