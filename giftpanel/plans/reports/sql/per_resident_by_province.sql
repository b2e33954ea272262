SELECT code AS contributor_province_code, round(sum(amount))::BIGINT AS monetary_amount, population,
       round((sum(amount) * 1000 / nullif(population, 0))::DECIMAL(38, 10), 1)::DOUBLE
           AS monetary_amount_per_1000
FROM gifts JOIN residents USING (year, code)
WHERE year = 2016
GROUP BY code, population
