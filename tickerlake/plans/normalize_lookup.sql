-- Hits projected onto symbol, name, exchange and type.
SELECT symbol, shortName AS name, exchange, quoteType AS type FROM lookup_hits
