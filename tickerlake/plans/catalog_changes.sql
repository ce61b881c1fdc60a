-- Each identity of a (type, symbol, exchange) after its first, with its first storage date and
-- the identity it followed; same-day identities ordered by their values, nulls first.
WITH firsts AS (
    SELECT type, symbol, exchange, short_name, long_name, market, underlying_symbol,
           min(added) AS changed_on
    FROM catalog_rows
    GROUP BY ALL
), ranked AS (
    SELECT *,
           lag(short_name) OVER w AS old_short_name, lag(long_name) OVER w AS old_long_name,
           lag(market) OVER w AS old_market, lag(underlying_symbol) OVER w AS old_underlying_symbol,
           row_number() OVER w AS nth
    FROM firsts
    WINDOW w AS (PARTITION BY type, symbol, exchange
                 ORDER BY changed_on, short_name NULLS FIRST, long_name NULLS FIRST,
                          market NULLS FIRST, underlying_symbol NULLS FIRST)
)
SELECT type, symbol, exchange, changed_on, old_short_name, old_long_name, old_market,
       old_underlying_symbol, short_name, long_name, market, underlying_symbol
FROM ranked
WHERE nth > 1
