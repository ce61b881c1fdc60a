-- Hits whose lower-cased quoteType differs from the normalised requested type.
SELECT requested_type, hit_type, count(*)::BIGINT AS hits, count(DISTINCT symbol)::BIGINT AS symbols
FROM (SELECT lower(trim(requested_type)) AS requested_type, lower(quoteType) AS hit_type, symbol
      FROM lookup_hits
      WHERE quoteType IS NOT NULL)
WHERE requested_type IN ('equity', 'etf', 'mutualfund', 'index', 'cryptocurrency', 'currency', 'future')
  AND hit_type <> requested_type
GROUP BY requested_type, hit_type
