-- What an ingest makes of every instrument found by terms of length 1..2.
WITH found AS (
    SELECT DISTINCT lower(trim(requested_type)) AS type, symbol
    FROM lookup_hits
    WHERE regexp_full_match(term, '[a-z0-9.\-]{1,2}')
      AND lower(trim(requested_type)) IN
          ('equity', 'etf', 'mutualfund', 'index', 'cryptocurrency', 'currency', 'future')
),
checked AS (
    SELECT symbol, bool_or(valid) AS valid
    FROM (SELECT * FROM validations QUALIFY validated_at = max(validated_at) OVER (PARTITION BY symbol))
    GROUP BY symbol
),
answers AS (
    SELECT symbol, quote_type FROM (
        SELECT * FROM quote_type_responses QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY symbol))
    UNION ALL
    SELECT symbol, quote_type FROM (
        SELECT * FROM quote_responses QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY symbol))
),
resolved AS (
    SELECT symbol, list_sort(list(DISTINCT lower(quote_type))) AS types FROM answers WHERE quote_type IS NOT NULL GROUP BY symbol
)
SELECT f.type, f.symbol,
       CASE WHEN EXISTS (SELECT 1 FROM catalog_rows c WHERE c.type = f.type AND c.symbol = f.symbol) THEN 'stored'
            WHEN v.valid IS NULL THEN 'unchecked'
            WHEN NOT v.valid THEN 'invalid'
            WHEN r.types IS NULL THEN 'unanswered'
            WHEN NOT list_contains(r.types, f.type) THEN 'other_type'
            ELSE 'added' END AS outcome,
       coalesce(r.types, []) AS resolved_types
FROM found f LEFT JOIN checked v ON v.symbol = f.symbol LEFT JOIN resolved r ON r.symbol = f.symbol
