-- Rows, symbols and distinct identities per (type, market, exchange).
SELECT type, market, exchange, sum(n)::BIGINT AS rows, count(DISTINCT symbol)::BIGINT AS symbols,
       count(*)::BIGINT AS identities
FROM (SELECT type, market, exchange, symbol, short_name, long_name, underlying_symbol,
             count(*) AS n
      FROM catalog_rows
      GROUP BY ALL)
GROUP BY type, market, exchange
