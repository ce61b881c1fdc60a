-- The stored catalog, every row unchanged.
SELECT * FROM catalog_rows
