-- Distinct (type, symbol) of hits, type being the normalised requested type.
SELECT DISTINCT lower(trim(requested_type)) AS type, symbol
FROM lookup_hits
WHERE lower(trim(requested_type)) IN ('equity', 'etf', 'mutualfund', 'index', 'cryptocurrency', 'currency', 'future')
