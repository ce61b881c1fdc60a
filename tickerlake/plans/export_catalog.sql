-- Every catalog row of the seven asset types, unchanged.
SELECT * FROM catalog_rows
WHERE type IN ('equity', 'etf', 'mutualfund', 'index', 'cryptocurrency', 'currency', 'future')
