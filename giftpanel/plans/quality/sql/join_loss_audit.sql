WITH fates AS (
    SELECT g.year, g.amount, CASE
        WHEN g.year IS NULL THEN 'no_year'
        WHEN r.code IS NOT NULL THEN 'joined'
        WHEN g.code IS NULL OR g.code = '' THEN 'no_code'
        WHEN g.code NOT IN (SELECT province_code FROM province_codes) THEN 'unknown_code'
        ELSE 'no_population'
    END AS fate
    FROM gifts g LEFT JOIN residents r ON g.year = r.year AND g.code = r.code
)
SELECT year, fate, count(*) AS n_records, sum(amount)::DECIMAL(28, 2) AS amount
FROM fates
GROUP BY ALL
