-- Profile rows without the officer list and two provider fields.
SELECT * EXCLUDE (company_officers, industry_dips, first_trade_date_epoch_utc) FROM profile_responses
