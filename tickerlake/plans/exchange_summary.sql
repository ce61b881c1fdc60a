-- Exchanges with their attributes, distinct symbols and rows.
SELECT exchange, exchange_name, market, timezone, currency, exchange_data_delay,
       count(DISTINCT symbol)::BIGINT AS symbols, count(*)::BIGINT AS rows
FROM catalog_rows
WHERE exchange IS NOT NULL
GROUP BY ALL
