-- Symbols answered both valid and invalid, with check counts, first and last check time, and
-- the answer of the latest check (latest time, then run, then answer; nulls lowest).
WITH latest AS (
    SELECT symbol, valid AS latest_valid
    FROM (SELECT symbol, valid,
                 row_number() OVER (PARTITION BY symbol
                                    ORDER BY validated_at DESC NULLS LAST,
                                             run_id DESC NULLS LAST,
                                             valid DESC NULLS LAST) AS n
          FROM validations)
    WHERE n = 1
), counts AS (
    SELECT symbol,
           count(*)::BIGINT AS checks,
           count_if(valid)::BIGINT AS true_answers,
           count_if(NOT valid)::BIGINT AS false_answers,
           min(validated_at) AS first_checked,
           max(validated_at) AS last_checked
    FROM validations
    GROUP BY symbol
)
SELECT c.symbol, c.checks, c.true_answers, c.false_answers, c.first_checked, c.last_checked,
       l.latest_valid
FROM counts c
JOIN latest l ON l.symbol IS NOT DISTINCT FROM c.symbol
WHERE c.true_answers >= 1 AND c.false_answers >= 1
