WITH money AS (SELECT year, code, sum(amount) AS amount FROM gifts GROUP BY ALL)
SELECT year, sum(amount)::DECIMAL(28, 2) AS monetary_amount, sum(population)::BIGINT AS population,
       round((sum(amount) * 1000 / nullif(sum(population), 0))::DECIMAL(38, 10), 1)::DOUBLE
           AS monetary_amount_per_1000
FROM money JOIN residents USING (year, code)
WHERE year >= 2015 AND population > 0
GROUP BY year
