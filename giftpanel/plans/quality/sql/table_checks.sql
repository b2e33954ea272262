WITH counts AS (
    SELECT 'contributions' AS table_name, count(*) AS n, count(*) FILTER (year > 2019) AS n_future FROM panel
    UNION ALL
    SELECT 'population', count(*), count(*) FILTER (year > 2019) FROM yearly_population
)
SELECT table_name, 'has_rows' AS check_name, 'error' AS severity, n AS n_rows, n > 0 AS passed FROM counts
UNION ALL
SELECT table_name, 'future_years', 'warn', n_future, n_future = 0 FROM counts
