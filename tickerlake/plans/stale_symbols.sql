-- Stored (type, symbol) pairs that no search of that type returned in the 90 days before the
-- latest fetch, with the date first stored and the latest fetch that returned them.
WITH stored AS (
    SELECT type, symbol, min(added) AS first_added
    FROM catalog_rows
    WHERE type IS NOT NULL AND symbol IS NOT NULL
    GROUP BY type, symbol
), seen AS (
    SELECT lower(trim(requested_type)) AS type, symbol, max(fetched_at) AS last_hit_at
    FROM lookup_hits
    WHERE symbol IS NOT NULL
      AND lower(trim(requested_type)) IN
          ('equity', 'etf', 'mutualfund', 'index', 'cryptocurrency', 'currency', 'future')
    GROUP BY 1, 2
)
SELECT s.type, s.symbol, s.first_added, h.last_hit_at
FROM stored s
LEFT JOIN seen h ON h.type = s.type AND h.symbol = s.symbol
WHERE h.last_hit_at IS NULL
   OR h.last_hit_at < (SELECT max(fetched_at) FROM lookup_hits) - INTERVAL 90 DAY
