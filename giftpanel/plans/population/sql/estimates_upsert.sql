SELECT geo, ref_date, max(released_at) AS released_at,
       first(population ORDER BY released_at DESC, population DESC NULLS LAST) AS population,
       first(population ORDER BY released_at, population DESC NULLS LAST) AS first_population
FROM estimates
WHERE series = 'town' AND geo IS NOT NULL AND ref_date IS NOT NULL
GROUP BY geo, ref_date
