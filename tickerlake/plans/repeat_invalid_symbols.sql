-- Symbols checked at least twice, false at least once, never true.
SELECT symbol, count(*)::BIGINT AS checks, min(validated_at) AS first_checked,
       max(validated_at) AS last_checked
FROM validations
GROUP BY symbol
HAVING count(*) >= 2 AND count_if(valid = false) >= 1 AND count_if(valid = true) = 0
