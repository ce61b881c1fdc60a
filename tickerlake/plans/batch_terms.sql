-- Distinct recorded terms of length 1..2 over the search alphabet, with their generation
-- index, the default seed's shuffled position (83 * index + 530) mod 1482, and batch of 1,000.
WITH indexed AS (
    SELECT term,
           CAST(CASE length(term)
               WHEN 1 THEN instr('abcdefghijklmnopqrstuvwxyz0123456789.-', substr(term, 1, 1)) - 1
               ELSE 38 + (instr('abcdefghijklmnopqrstuvwxyz0123456789.-', substr(term, 1, 1)) - 1) * 38
                       + instr('abcdefghijklmnopqrstuvwxyz0123456789.-', substr(term, 2, 1)) - 1
           END AS BIGINT) AS term_id
    FROM (SELECT DISTINCT term FROM lookup_hits
          WHERE length(term) BETWEEN 1 AND 2 AND regexp_full_match(term, '[a-z0-9.\-]+'))
)
SELECT term, term_id, CAST((83 * term_id + 530) % 1482 AS BIGINT) AS position,
       CAST((83 * term_id + 530) % 1482 // 1000 + 1 AS INTEGER) AS batch
FROM indexed
