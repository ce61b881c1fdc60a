-- Instruments stored under two or more (short_name, long_name) pairs.
SELECT type, symbol, exchange, count(*)::BIGINT AS names,
       min(first_added) AS first_added, max(last_added) AS last_added
FROM (SELECT type, symbol, exchange, short_name, long_name,
             min(added) AS first_added, max(added) AS last_added
      FROM catalog_rows
      GROUP BY ALL)
GROUP BY type, symbol, exchange
HAVING count(*) >= 2
