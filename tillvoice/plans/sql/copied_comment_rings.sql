-- uses: comments
WITH RECURSIVE
    pasted AS (SELECT DISTINCT username, stripped FROM comments WHERE username <> 'guest' AND length(stripped) >= 100),
    links AS (SELECT a.username, b.username AS other FROM pasted a JOIN pasted b USING (stripped)
              WHERE a.username <> b.username),
    reached AS (SELECT * FROM links
                UNION SELECT r.username, l.other FROM reached r JOIN links l ON r.other = l.username)
SELECT username, min(other) AS ring, count(DISTINCT other) AS ring_size FROM reached GROUP BY username
