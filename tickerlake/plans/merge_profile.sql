-- The quote merge, full-outer-joined with all profile rows on symbol.
WITH qt AS (
    SELECT symbol, exchange, lower(quote_type) AS type, short_name, long_name, underlying_symbol,
           time_zone_full_name AS timezone,
           make_timestamp(first_trade_date_epoch_utc * 1000000) AS first_trade_date,
           gmt_off_set_milliseconds
    FROM quote_type_responses
), q AS (
    SELECT symbol, exchange, lower(quote_type) AS type, currency, market,
           full_exchange_name AS exchange_name, exchange_data_delayed_by AS exchange_data_delay
    FROM quote_responses
), merged AS (
    SELECT coalesce(qt.symbol, q.symbol) AS symbol, coalesce(qt.exchange, q.exchange) AS exchange,
           coalesce(qt.type, q.type) AS type, qt.short_name, qt.long_name, qt.underlying_symbol,
           qt.timezone, qt.first_trade_date, qt.gmt_off_set_milliseconds, q.currency, q.market,
           q.exchange_name, q.exchange_data_delay
    FROM qt FULL OUTER JOIN q
      ON qt.symbol = q.symbol AND qt.exchange = q.exchange AND qt.type = q.type
), p AS (
    SELECT * EXCLUDE (company_officers, industry_dips, first_trade_date_epoch_utc, run_id, fetched_at)
    FROM profile_responses
)
SELECT coalesce(m.symbol, p.symbol) AS symbol, m.* EXCLUDE (symbol), p.* EXCLUDE (symbol)
FROM merged m FULL OUTER JOIN p ON m.symbol = p.symbol
