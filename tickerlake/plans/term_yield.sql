-- Distinct terms, hits and distinct symbols per type and term length (terms of length 1..4).
SELECT lower(trim(requested_type)) AS requested_type, CAST(length(term) AS INTEGER) AS term_length,
       count(DISTINCT term)::BIGINT AS terms, count(*)::BIGINT AS hits,
       count(DISTINCT symbol)::BIGINT AS symbols
FROM lookup_hits
WHERE length(term) BETWEEN 1 AND 4 AND regexp_full_match(term, '[a-z0-9.\-]+')
  AND lower(trim(requested_type)) IN ('equity', 'etf', 'mutualfund', 'index', 'cryptocurrency', 'currency', 'future')
GROUP BY 1, 2
