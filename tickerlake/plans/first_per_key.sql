-- First hit per (symbol, exchange) by fetched_at, response_rank, term, name, type; nulls first.
SELECT symbol, exchange, name, type
FROM (SELECT symbol, exchange, shortName AS name, quoteType AS type,
             row_number() OVER (PARTITION BY symbol, exchange
                                ORDER BY fetched_at, response_rank, term, shortName NULLS FIRST,
                                         quoteType NULLS FIRST) AS rn
      FROM lookup_hits)
WHERE rn = 1
