-- Quote-type rows in catalog names.
SELECT symbol, exchange, lower(quote_type) AS type, short_name, long_name, underlying_symbol,
           time_zone_full_name AS timezone,
           make_timestamp(first_trade_date_epoch_utc * 1000000) AS first_trade_date,
           gmt_off_set_milliseconds, run_id, fetched_at
FROM quote_type_responses
