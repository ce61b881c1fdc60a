-- Valid symbols that the quote responses leave out.
WITH valid AS (
    SELECT symbol
    FROM (SELECT symbol, valid, validated_at,
                 max(validated_at) OVER (PARTITION BY symbol) AS latest
          FROM validations)
    WHERE validated_at = latest
    GROUP BY symbol
    HAVING bool_or(coalesce(valid, false))
)
SELECT symbol FROM valid WHERE symbol NOT IN (SELECT symbol FROM quote_responses)
