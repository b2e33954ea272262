SELECT geo, code AS town_code, listed_code IS NOT NULL AS listed, year, month, population
FROM estimates
WHERE series = 'town' AND geo <> 'Canada'
