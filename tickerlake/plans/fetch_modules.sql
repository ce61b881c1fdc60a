-- Current quote-type rows of the valid symbols.
WITH valid AS (
    SELECT symbol
    FROM (SELECT symbol, valid, validated_at,
                 max(validated_at) OVER (PARTITION BY symbol) AS latest
          FROM validations)
    WHERE validated_at = latest
    GROUP BY symbol
    HAVING bool_or(coalesce(valid, false))
)
SELECT * EXCLUDE (latest)
FROM (SELECT *, max(fetched_at) OVER (PARTITION BY symbol) AS latest FROM quote_type_responses)
WHERE fetched_at = latest AND symbol IN (SELECT symbol FROM valid)
