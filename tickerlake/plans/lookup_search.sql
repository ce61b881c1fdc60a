-- Hits of terms of length 1..2 for all seven types, requested type normalised.
SELECT term, lower(trim(requested_type)) AS requested_type, symbol, exchange, shortName, quoteType
FROM lookup_hits
WHERE length(term) BETWEEN 1 AND 2 AND regexp_full_match(term, '[a-z0-9.\-]+')
  AND lower(trim(requested_type)) IN ('equity', 'etf', 'mutualfund', 'index', 'cryptocurrency', 'currency', 'future')
