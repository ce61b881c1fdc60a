-- Current quote-type and quote rows of a symbol that differ on exchange or type.
WITH qt AS (
    SELECT symbol, exchange AS qt_exchange, lower(quote_type) AS qt_type
    FROM (SELECT *, max(fetched_at) OVER (PARTITION BY symbol) AS latest FROM quote_type_responses)
    WHERE fetched_at = latest
), q AS (
    SELECT symbol, exchange AS q_exchange, lower(quote_type) AS q_type
    FROM (SELECT *, max(fetched_at) OVER (PARTITION BY symbol) AS latest FROM quote_responses)
    WHERE fetched_at = latest
)
SELECT DISTINCT qt.symbol, qt_exchange, q_exchange, qt_type, q_type
FROM qt JOIN q USING (symbol)
WHERE NOT (coalesce(qt_exchange = q_exchange, false) AND coalesce(qt_type = q_type, false))
