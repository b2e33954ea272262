-- A row of nulls changes no statistic, and keeps the columns of an empty table in the result.
WITH cells AS (
    SELECT 'contribution_records' AS table_name, column_name, cell
    FROM (FROM contribution_records UNION ALL BY NAME SELECT NULL AS record_id)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (record_id, recipient_id, filed_at))))
    UNION ALL
    SELECT 'population_estimates', column_name, cell
    FROM (FROM population_estimates UNION ALL BY NAME SELECT NULL AS geo)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (ref_date, geo, estimate))
), numbers AS (
    SELECT *, try_cast(regexp_extract(
        cell, '^[[:space:]]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[[:space:]]*$', 1
    ) AS DOUBLE) AS number
    FROM cells
)
SELECT table_name, column_name, count(cell) AS n_filled, avg(number) AS mean, stddev_samp(number) AS stddev,
       min(cell) AS min_text, max(cell) AS max_text
FROM numbers
GROUP BY ALL
