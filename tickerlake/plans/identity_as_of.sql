-- The identity of every hit's instrument on the UTC day of the hit.
WITH dated AS (
    SELECT symbol, exchange, added, type, short_name, long_name, market, underlying_symbol
    FROM catalog_rows
    WHERE exchange IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY symbol, exchange, added
        ORDER BY long_name DESC NULLS LAST, short_name DESC NULLS LAST, market DESC NULLS LAST,
                 underlying_symbol DESC NULLS LAST, type DESC NULLS LAST) = 1
)
SELECT h.symbol, h.exchange, h.fetched_at, d.type, d.short_name, d.long_name, d.market, d.underlying_symbol, d.added
FROM (SELECT *, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day FROM lookup_hits) h
ASOF LEFT JOIN dated d ON h.symbol = d.symbol AND h.exchange = d.exchange AND h.day >= d.added
