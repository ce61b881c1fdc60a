-- Rows and distinct symbols added per day and type.
SELECT added, type, count(*)::BIGINT AS rows, count(DISTINCT symbol)::BIGINT AS symbols
FROM catalog_rows
GROUP BY added, type
