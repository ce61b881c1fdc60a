-- Found (type, symbol) with no catalog row of that type and symbol.
SELECT f.type, f.symbol
FROM (SELECT DISTINCT lower(trim(requested_type)) AS type, symbol FROM lookup_hits
      WHERE lower(trim(requested_type)) IN ('equity', 'etf', 'mutualfund', 'index', 'cryptocurrency', 'currency', 'future')) f
WHERE NOT EXISTS (SELECT 1 FROM catalog_rows c WHERE c.type = f.type AND c.symbol = f.symbol)
