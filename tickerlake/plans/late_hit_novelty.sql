-- New (type, symbol) pairs whose every hit with a known delay landed over an hour after its
-- fetch, counted per type and band of the shortest delay.
WITH per_pair AS (
    SELECT lower(trim(requested_type)) AS type, symbol,
           min(epoch_us(landed_at) - epoch_us(fetched_at)) AS delay
    FROM lookup_hits
    WHERE symbol IS NOT NULL
      AND lower(trim(requested_type)) IN
          ('equity', 'etf', 'mutualfund', 'index', 'cryptocurrency', 'currency', 'future')
    GROUP BY 1, 2
)
SELECT type,
       CASE WHEN delay <= 86400000000 THEN 'up_to_1d'
            WHEN delay <= 7 * 86400000000 THEN '1d_to_7d'
            ELSE 'over_7d' END AS delay_band,
       count(*)::BIGINT AS symbols
FROM per_pair p
WHERE delay > 3600000000
  AND NOT EXISTS (SELECT 1 FROM catalog_rows c WHERE c.type = p.type AND c.symbol = p.symbol)
GROUP BY 1, 2
