-- Quote rows in catalog names.
SELECT symbol, exchange, lower(quote_type) AS type, currency, market,
           full_exchange_name AS exchange_name, exchange_data_delayed_by AS exchange_data_delay
FROM quote_responses
