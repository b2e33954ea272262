WITH totals AS (
    SELECT year, sum(amount) AS x,
           row_number() OVER (PARTITION BY year ORDER BY sum(amount)) AS i, count(*) OVER (PARTITION BY year) AS n
    FROM named_gifts
    WHERE year IS NOT NULL AND amount > 0
    GROUP BY year, contributor_name, postal_code
)
SELECT year, n AS n_contributors, sum(x)::DECIMAL(28, 2) AS amount,
       sum((2 * i - n - 1) * x) / (n * sum(x)) AS gini,
       sum(x) FILTER (i > n - ceil(n / 100)) / sum(x) AS top_percent_share
FROM totals
GROUP BY year, n
