-- Found symbols whose latest validation is true.
WITH valid AS (
    SELECT symbol
    FROM (SELECT symbol, valid, validated_at,
                 max(validated_at) OVER (PARTITION BY symbol) AS latest
          FROM validations)
    WHERE validated_at = latest
    GROUP BY symbol
    HAVING bool_or(coalesce(valid, false))
)
SELECT DISTINCT symbol FROM lookup_hits WHERE symbol IN (SELECT symbol FROM valid)
