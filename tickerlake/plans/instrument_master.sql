-- The latest names, trading data and company data of each instrument, each group from one row.
WITH names AS (
        SELECT type, symbol, short_name, long_name, underlying_symbol, timezone, gmt_off_set_milliseconds,
        first_trade_date
    FROM catalog_rows
        WHERE short_name IS NOT NULL OR long_name IS NOT NULL OR underlying_symbol IS NOT NULL OR timezone IS
        NOT NULL OR gmt_off_set_milliseconds IS NOT NULL OR first_trade_date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY type, symbol ORDER BY added DESC, short_name DESC NULLS LAST,
        long_name DESC NULLS LAST, underlying_symbol DESC NULLS LAST, timezone DESC NULLS LAST,
        gmt_off_set_milliseconds DESC NULLS LAST, first_trade_date DESC NULLS LAST) = 1
),
trading AS (
    SELECT type, symbol, currency, market, exchange_data_delay, exchange_name, exchange
    FROM catalog_rows
        WHERE currency IS NOT NULL OR market IS NOT NULL OR exchange_data_delay IS NOT NULL OR exchange_name
        IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY type, symbol ORDER BY added DESC, currency DESC NULLS LAST,
        market DESC NULLS LAST, exchange_data_delay DESC NULLS LAST, exchange_name DESC NULLS LAST, exchange
        DESC NULLS LAST) = 1
),
company AS (
        SELECT type, symbol, address1, address2, city, country, fax, full_time_employees, industry,
        industry_disp, industry_key, phone, sector, sector_disp, sector_key, state, website, zip
    FROM catalog_rows
        WHERE address1 IS NOT NULL OR address2 IS NOT NULL OR city IS NOT NULL OR country IS NOT NULL OR fax
        IS NOT NULL OR full_time_employees IS NOT NULL OR industry IS NOT NULL OR industry_disp IS NOT NULL OR
        industry_key IS NOT NULL OR phone IS NOT NULL OR sector IS NOT NULL OR sector_disp IS NOT NULL OR
        sector_key IS NOT NULL OR state IS NOT NULL OR website IS NOT NULL OR zip IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY type, symbol ORDER BY added DESC, address1 DESC NULLS LAST,
        address2 DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST, fax DESC NULLS LAST,
        full_time_employees DESC NULLS LAST, industry DESC NULLS LAST, industry_disp DESC NULLS LAST,
        industry_key DESC NULLS LAST, phone DESC NULLS LAST, sector DESC NULLS LAST, sector_disp DESC NULLS
        LAST, sector_key DESC NULLS LAST, state DESC NULLS LAST, website DESC NULLS LAST, zip DESC NULLS LAST)
        = 1
),
listed AS (
    SELECT type, symbol, exchange
    FROM catalog_rows
    WHERE exchange IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY type, symbol ORDER BY added DESC, exchange DESC NULLS LAST) = 1
),
dates AS (
    SELECT type, symbol, min(added) AS first_added, max(added) AS last_added FROM catalog_rows GROUP BY ALL
)
SELECT d.type, d.symbol, n.short_name, n.long_name, n.underlying_symbol, n.timezone,
    n.gmt_off_set_milliseconds, n.first_trade_date, t.currency, t.market, t.exchange_data_delay,
    t.exchange_name,
       CASE WHEN t.symbol IS NULL THEN l.exchange ELSE t.exchange END AS exchange,
              c.address1, c.address2, c.city, c.country, c.fax, c.full_time_employees, c.industry,
           c.industry_disp, c.industry_key, c.phone, c.sector, c.sector_disp, c.sector_key, c.state,
           c.website, c.zip, d.first_added, d.last_added
FROM dates d
LEFT JOIN names n USING (type, symbol)
LEFT JOIN trading t USING (type, symbol)
LEFT JOIN company c USING (type, symbol)
LEFT JOIN listed l USING (type, symbol)
