-- Per type and fetch module: catalog rows, rows with every column of that module null, and of
-- those the rows whose symbol has no response row in the module.
WITH flagged AS (
    SELECT type, symbol,
           first_trade_date IS NULL AND gmt_off_set_milliseconds IS NULL AND long_name IS NULL
               AND short_name IS NULL AND timezone IS NULL AND underlying_symbol IS NULL
               AS quote_type_null,
           currency IS NULL AND market IS NULL AND exchange_data_delay IS NULL
               AND exchange_name IS NULL AS quotes_null,
           address1 IS NULL AND address2 IS NULL AND city IS NULL AND country IS NULL
               AND fax IS NULL AND full_time_employees IS NULL AND industry IS NULL
               AND industry_disp IS NULL AND industry_key IS NULL AND phone IS NULL
               AND sector IS NULL AND sector_disp IS NULL AND sector_key IS NULL
               AND state IS NULL AND website IS NULL AND zip IS NULL AS profile_null,
           symbol IN (SELECT symbol FROM quote_type_responses WHERE symbol IS NOT NULL) AS quote_type_answered,
           symbol IN (SELECT symbol FROM quote_responses WHERE symbol IS NOT NULL) AS quotes_answered,
           symbol IN (SELECT symbol FROM profile_responses WHERE symbol IS NOT NULL) AS profile_answered
    FROM catalog_rows
), per_module AS (
    SELECT type, 'quote_type' AS module, quote_type_null AS is_null, quote_type_answered AS answered FROM flagged
    UNION ALL
    SELECT type, 'quotes', quotes_null, quotes_answered FROM flagged
    UNION ALL
    SELECT type, 'profile', profile_null, profile_answered FROM flagged
)
SELECT type, module,
       count(*)::BIGINT AS rows,
       count_if(is_null)::BIGINT AS null_rows,
       count_if(is_null AND NOT coalesce(answered, false))::BIGINT AS unanswered_rows
FROM per_module
GROUP BY type, module
