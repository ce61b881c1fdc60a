-- Every identity ever answered for a found and valid instrument, dated by its first fetch.
WITH valid AS (
    SELECT symbol
    FROM (SELECT *, max(validated_at) OVER (PARTITION BY symbol) AS latest FROM validations)
    WHERE validated_at = latest
    GROUP BY symbol
    HAVING bool_or(coalesce(valid, false))
),
wanted AS (
    SELECT DISTINCT lower(trim(requested_type)) AS type, symbol
    FROM lookup_hits
    WHERE symbol IN (SELECT symbol FROM valid)
      AND lower(trim(requested_type)) IN
          ('equity', 'etf', 'mutualfund', 'index', 'cryptocurrency', 'currency', 'future')
),
qt AS (SELECT * FROM quote_type_responses),
q AS (SELECT * FROM quote_responses),
merged AS (
    SELECT coalesce(qt.symbol, q.symbol) AS symbol, coalesce(qt.exchange, q.exchange) AS exchange,
           lower(coalesce(qt.quote_type, q.quote_type)) AS type, qt.short_name, qt.long_name, qt.underlying_symbol,
           qt.time_zone_full_name AS timezone, make_timestamp(qt.first_trade_date_epoch_utc * 1000000) AS first_trade_date,
           qt.gmt_off_set_milliseconds, q.currency, q.market, q.full_exchange_name AS exchange_name,
           q.exchange_data_delayed_by AS exchange_data_delay,
           greatest(qt.fetched_at, q.fetched_at) AS known_at
    FROM qt FULL OUTER JOIN q ON qt.symbol = q.symbol AND qt.exchange = q.exchange AND lower(qt.quote_type) = lower(q.quote_type)
),
p AS (
    SELECT * FROM profile_responses
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY symbol)
),
known AS (
    SELECT m.symbol, nullif(m.exchange, '') AS exchange, m.first_trade_date, m.gmt_off_set_milliseconds, m.long_name,
    m.short_name, m.timezone, m.underlying_symbol, m.currency, nullif(m.market, '') AS market,
    m.exchange_data_delay, m.exchange_name, p.address1, p.address2, p.city, p.country, p.fax,
    CASE WHEN isnan(p.full_time_employees) THEN NULL
         ELSE CAST(trunc(p.full_time_employees) AS BIGINT) END AS full_time_employees,
    p.industry, p.industry_disp, p.industry_key, p.phone, p.sector, p.sector_disp, p.sector_key,
    p.state, p.website, p.zip,
    m.type, m.known_at
    FROM merged m JOIN wanted w ON w.symbol = m.symbol AND w.type = m.type LEFT JOIN p ON m.symbol = p.symbol
)
SELECT DISTINCT * EXCLUDE (type, known_at), CAST(known_at AT TIME ZONE 'UTC' AS DATE) AS added, type
FROM (SELECT * FROM known QUALIFY known_at = min(known_at) OVER (
    PARTITION BY symbol, exchange, type, short_name, long_name, market, underlying_symbol))
