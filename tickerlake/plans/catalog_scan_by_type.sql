-- The equity rows of the catalog.
SELECT * FROM catalog_rows WHERE type = 'equity'
