SELECT year, code AS town_code, month, max(population) AS population
FROM last_estimates
WHERE series = 'town'
GROUP BY ALL
