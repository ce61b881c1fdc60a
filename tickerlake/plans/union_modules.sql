-- Rows of both modules labelled by module.
SELECT 'quote_type' AS module, symbol, run_id, fetched_at FROM quote_type_responses
UNION ALL
SELECT 'summary_profile' AS module, symbol, run_id, fetched_at FROM profile_responses
