WITH lags AS (
    SELECT year, political_entity, (filed_at::DATE - received_on)::INTEGER AS n_days, year(filed_at) > year AS is_late
    FROM gifts
    WHERE received_on IS NOT NULL
)
SELECT year, political_entity, count(*) AS n_records,
       list(n_days ORDER BY n_days)[(count(*) + 1) // 2] AS median_days,
       list(n_days ORDER BY n_days)[(9 * count(*) + 9) // 10] AS p90_days,
       count(*) FILTER (is_late) AS n_after_year_end
FROM lags
GROUP BY year, political_entity
