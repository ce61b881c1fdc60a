-- The 20 most returned symbols, ranked, with their share of all hits.
SELECT CAST(row_number() OVER (ORDER BY hits DESC, symbol) AS INTEGER) AS rank, symbol, hits,
       hits / (SELECT count(*) FROM lookup_hits) AS share
FROM (SELECT symbol, count(*)::BIGINT AS hits FROM lookup_hits GROUP BY symbol)
ORDER BY hits DESC, symbol
LIMIT 20
