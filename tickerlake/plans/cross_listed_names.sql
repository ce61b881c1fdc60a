-- Equity long names (NFC, whitespace folded, trimmed, lower-cased) on two or more exchanges.
SELECT name_key, count(DISTINCT exchange)::BIGINT AS exchanges,
       list_sort(list_distinct(list(symbol))) AS symbols
FROM (SELECT lower(trim(regexp_replace(nfc_normalize(long_name), '\s+', ' ', 'g'))) AS name_key,
             exchange, symbol
      FROM catalog_rows
      WHERE type = 'equity' AND long_name IS NOT NULL)
GROUP BY name_key
HAVING count(DISTINCT exchange) >= 2
