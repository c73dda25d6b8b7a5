WITH words AS (
    SELECT id, regexp_matches(comment, '\p{Ll}') AS mixed, unnest(list) AS word, generate_subscripts(list, 1) AS place
    FROM (SELECT *, regexp_extract_all(comment, '[\pL\p{Nd}'']+') AS list FROM feedback_curated)
), valences AS (
    SELECT id, kind,
           (abs(weight) + CASE WHEN mixed AND NOT regexp_matches(word, '\p{Ll}') THEN 0.733 ELSE 0 END
                + CASE WHEN lag(kind) OVER text = 'modifier' THEN lag(weight) OVER text ELSE 0 END)::DECIMAL(18, 3)
           * sign(weight)
           * CASE WHEN bool_or(kind = 'negator') OVER (text ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
                  THEN -0.74 ELSE 1.00 END
           * CASE sign(place - min(place) FILTER (lower(word) = 'but') OVER (PARTITION BY id))
                  WHEN -1 THEN 0.5 WHEN 1 THEN 1.5 ELSE 1.0 END AS valence
    FROM words LEFT JOIN sentiment_lexicon ON token = lower(word)
    WINDOW text AS (PARTITION BY id ORDER BY place)
), strengths AS (
    SELECT id, coalesce(total + sign(total) * 0.292 * least(len(regexp_extract_all(comment, '!')), 4), 0)::DOUBLE AS s
    FROM feedback_curated
    LEFT JOIN (SELECT id, sum(valence) AS total FROM valences WHERE kind = 'valence' GROUP BY id) USING (id)
)
SELECT id, round(s / sqrt(s * s + 15), 4) AS lexicon_score,
       CASE WHEN lexicon_score >= 0.05 THEN 'positive' WHEN lexicon_score <= -0.05 THEN 'negative'
            ELSE 'neutral' END AS lexicon_label
FROM strengths
