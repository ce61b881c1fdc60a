-- Catalog rows as read back from partition folders: an empty market or exchange is null.
SELECT * REPLACE (nullif(market, '') AS market, nullif(exchange, '') AS exchange) FROM catalog_rows
