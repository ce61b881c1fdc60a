-- Catalog rows; their order is checked separately.
SELECT * FROM catalog_rows
