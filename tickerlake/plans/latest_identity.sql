-- Most recently added identity per (type, symbol, exchange); ties go to the greatest
-- long_name, then short_name, nulls lowest.
SELECT type, symbol, exchange, short_name, long_name, market, underlying_symbol, added
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY type, symbol, exchange
        ORDER BY added DESC, long_name DESC NULLS LAST, short_name DESC NULLS LAST,
                 market DESC NULLS LAST, underlying_symbol DESC NULLS LAST) AS rn
    FROM catalog_rows)
WHERE rn = 1
