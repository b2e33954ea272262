WITH seen AS (
    SELECT 'stopped' AS moment, * FROM gifts WHERE filed_at < TIMESTAMP '2019-01-01'
    UNION ALL
    SELECT 'restarted', * FROM gifts
)
SELECT moment, year, count(DISTINCT (code, electoral_district, recipient_party)) AS n_rows,
       sum(amount)::DECIMAL(28, 2) AS monetary_amount
FROM seen
GROUP BY ALL
