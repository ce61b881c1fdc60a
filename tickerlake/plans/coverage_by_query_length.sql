-- Distinct symbols found by terms of length <= L, per type and L in 1..3, and share of L = 3.
WITH shortest AS (
    SELECT lower(trim(requested_type)) AS requested_type, symbol, min(length(term)) AS m
    FROM lookup_hits
    WHERE length(term) BETWEEN 1 AND 3 AND regexp_full_match(term, '[a-z0-9.\-]+')
      AND lower(trim(requested_type)) IN ('equity', 'etf', 'mutualfund', 'index', 'cryptocurrency', 'currency', 'future')
    GROUP BY 1, 2
), lengths AS (SELECT CAST(range AS INTEGER) AS query_length FROM range(1, 4))
SELECT s.requested_type, l.query_length, count_if(s.m <= l.query_length)::BIGINT AS symbols,
       count_if(s.m <= l.query_length) / count(*) AS share
FROM shortest s, lengths l
GROUP BY 1, 2
