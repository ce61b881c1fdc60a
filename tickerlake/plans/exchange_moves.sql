-- Stored (type, symbol) pairs whose current quote-type or quote answer names an exchange no
-- stored row of the pair has, with the module and the exchange and date of the pair's latest
-- stored row.
WITH reported AS (
    SELECT DISTINCT 'quote_type' AS module, lower(quote_type) AS type, symbol, exchange AS reported_exchange
    FROM (SELECT *, max(fetched_at) OVER (PARTITION BY symbol) AS latest FROM quote_type_responses)
    WHERE fetched_at = latest AND exchange IS NOT NULL AND quote_type IS NOT NULL
    UNION
    SELECT DISTINCT 'quotes', lower(quote_type), symbol, exchange
    FROM (SELECT *, max(fetched_at) OVER (PARTITION BY symbol) AS latest FROM quote_responses)
    WHERE fetched_at = latest AND exchange IS NOT NULL AND quote_type IS NOT NULL
), listings AS (
    SELECT type, symbol, exchange, max(added) AS added
    FROM catalog_rows
    WHERE type IS NOT NULL AND symbol IS NOT NULL AND exchange IS NOT NULL
    GROUP BY type, symbol, exchange
), latest AS (
    SELECT type, symbol, exchange AS stored_exchange, added AS stored_added
    FROM (SELECT *, row_number() OVER (PARTITION BY type, symbol
                                       ORDER BY added DESC NULLS LAST, exchange DESC) AS n
          FROM listings)
    WHERE n = 1
)
SELECT r.type, r.symbol, r.module, r.reported_exchange, l.stored_exchange, l.stored_added
FROM reported r
JOIN latest l ON l.type = r.type AND l.symbol = r.symbol
WHERE NOT EXISTS (SELECT 1 FROM listings k
                  WHERE k.type = r.type AND k.symbol = r.symbol AND k.exchange = r.reported_exchange)
