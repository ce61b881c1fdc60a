-- One row per comma-separated element of each request's terms, or else of its symbols.
WITH pick AS (
    SELECT request_id,
           CASE WHEN lookup_queries IS NOT NULL AND lookup_queries <> '' THEN 'term'
                WHEN symbols IS NOT NULL AND symbols <> '' THEN 'symbol' END AS kind,
           CASE WHEN lookup_queries IS NOT NULL AND lookup_queries <> '' THEN lookup_queries
                WHEN symbols IS NOT NULL AND symbols <> '' THEN symbols END AS keys
    FROM ingest_requests
)
SELECT request_id, kind, CAST(generate_subscripts(string_split(keys, ','), 1) AS INTEGER) AS position,
       unnest(string_split(keys, ',')) AS key
FROM pick
WHERE kind IS NOT NULL
