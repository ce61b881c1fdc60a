-- Symbols with a profile but no quote-type or quote row.
SELECT DISTINCT symbol FROM profile_responses
WHERE symbol NOT IN (SELECT symbol FROM quote_type_responses)
  AND symbol NOT IN (SELECT symbol FROM quote_responses)
