-- Quote-type rows whose type was requested for their symbol.
SELECT symbol, exchange, lower(quote_type) AS type, short_name, long_name
FROM quote_type_responses qt
WHERE EXISTS (SELECT 1 FROM lookup_hits h
              WHERE h.symbol = qt.symbol AND lower(trim(h.requested_type)) = lower(qt.quote_type))
