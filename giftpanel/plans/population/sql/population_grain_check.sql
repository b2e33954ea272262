SELECT series, year, code AS geo_code, count(*) AS n_rows,
       min(population) AS min_population, max(population) AS max_population
FROM last_estimates
GROUP BY ALL
HAVING count(*) > 1
