SELECT electoral_district, round(sum(monetary_amount))::BIGINT AS amount
FROM panel
WHERE year = 2018
GROUP BY ALL
ORDER BY sum(monetary_amount) DESC NULLS FIRST, electoral_district NULLS LAST
LIMIT 10
