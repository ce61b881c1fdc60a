-- Whole-row distinct catalog rows.
SELECT DISTINCT * FROM catalog_rows
