-- The catalog at the end of 2025-12-31.
SELECT * FROM catalog_rows WHERE added <= DATE '2025-12-31'
