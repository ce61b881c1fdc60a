-- Quote-type and quote rows unioned by column name.
SELECT * FROM quote_type_responses
UNION ALL BY NAME
SELECT * FROM quote_responses
