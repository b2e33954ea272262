SELECT contributor_province_code,
       round(sum(monetary_amount))::BIGINT AS monetary_amount,
       sum(population)::BIGINT AS population,
       round((sum(monetary_amount) * 1000 / nullif(sum(population), 0))::DECIMAL(38, 10), 1)::DOUBLE
           AS monetary_amount_per_1000
FROM panel JOIN yearly_population p (year, contributor_province_code) USING (year, contributor_province_code)
WHERE year = 2016
GROUP BY ALL
ORDER BY monetary_amount_per_1000 DESC NULLS FIRST, contributor_province_code
