SELECT year, code AS province_code, sum(amount)::DECIMAL(28, 2) AS amount, population,
       sum(amount) * 1000 / population AS amount_per_1000
FROM gifts JOIN residents USING (year, code)
WHERE population > 0
GROUP BY year, code, population
