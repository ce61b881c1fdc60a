-- Stored symbols that a module never answered, in requests of 500.
WITH missing AS (
    SELECT 'quote_type' AS module, symbol FROM catalog_rows WHERE symbol NOT IN (SELECT symbol FROM quote_type_responses)
    UNION
    SELECT 'summary_profile', symbol FROM catalog_rows WHERE symbol NOT IN (SELECT symbol FROM profile_responses)
    UNION
    SELECT 'quotes', symbol FROM catalog_rows WHERE symbol NOT IN (SELECT symbol FROM quote_responses)
),
placed AS (
    SELECT module, symbol, row_number() OVER (PARTITION BY module ORDER BY symbol) AS place FROM missing
)
SELECT module, CAST((place - 1) // 500 + 1 AS INTEGER) AS request, list(symbol ORDER BY symbol) AS symbols
FROM placed GROUP BY 1, 2
