-- Profile rows on the 30 catalog columns.
SELECT symbol, CAST(NULL AS VARCHAR) AS exchange, CAST(NULL AS TIMESTAMP) AS first_trade_date,
       CAST(NULL AS BIGINT) AS gmt_off_set_milliseconds, CAST(NULL AS VARCHAR) AS long_name,
       CAST(NULL AS VARCHAR) AS short_name, CAST(NULL AS VARCHAR) AS timezone,
       CAST(NULL AS VARCHAR) AS underlying_symbol, CAST(NULL AS VARCHAR) AS currency,
       CAST(NULL AS VARCHAR) AS market, CAST(NULL AS BIGINT) AS exchange_data_delay,
       CAST(NULL AS VARCHAR) AS exchange_name, address1, address2, city, country, fax,
       CASE WHEN isnan(full_time_employees) THEN NULL
            ELSE CAST(full_time_employees AS BIGINT) END AS full_time_employees,
       industry, industry_disp, industry_key, phone, sector, sector_disp, sector_key, state,
       website, zip, CAST(NULL AS DATE) AS added, CAST(NULL AS VARCHAR) AS type
FROM profile_responses
