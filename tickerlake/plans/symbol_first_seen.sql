-- First storage date, row count and distinct exchanges per (type, symbol).
SELECT type, symbol, min(added) AS first_added, count(*)::BIGINT AS rows,
       count(DISTINCT exchange)::BIGINT AS exchanges
FROM catalog_rows
GROUP BY type, symbol
