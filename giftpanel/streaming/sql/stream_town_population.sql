SELECT year, code AS town_code, month, released_at, population
FROM last_estimates
WHERE series = 'town' AND year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY year, code ORDER BY released_at DESC, population DESC NULLS LAST) = 1
