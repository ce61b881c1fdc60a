-- Null counts of every catalog column but type, per type.
WITH long AS (
    UNPIVOT (SELECT type,
                    COLUMNS(* EXCLUDE (type)) IS NULL
             FROM catalog_rows)
    ON COLUMNS(* EXCLUDE (type)) INTO NAME column_name VALUE is_null
)
SELECT type, column_name, count(*)::BIGINT AS rows, count_if(is_null)::BIGINT AS nulls
FROM long
GROUP BY type, column_name
