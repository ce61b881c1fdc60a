-- Distinct symbols and employees (over distinct symbol/figure pairs) per type, sector, industry.
SELECT type, sector, industry, count(DISTINCT symbol)::BIGINT AS symbols,
       sum(full_time_employees)::BIGINT AS employees
FROM (SELECT DISTINCT type, sector, industry, symbol, full_time_employees FROM catalog_rows)
GROUP BY type, sector, industry
