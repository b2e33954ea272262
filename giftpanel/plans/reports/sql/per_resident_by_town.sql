WITH money AS (
    SELECT town_code, year, sum(amount)::DECIMAL(28, 2) AS amount
    FROM gifts JOIN town_codes ON city = town_name AND code = province_code
    WHERE year IS NOT NULL
    GROUP BY ALL
), people AS (
    SELECT listed_code AS town_code, year, population
    FROM estimates
    WHERE series = 'town'
    QUALIFY row_number() OVER (
        PARTITION BY listed_code, year ORDER BY month DESC NULLS LAST, population DESC NULLS LAST
    ) = 1
)
SELECT town_code, year, amount, population, amount * 1000 / nullif(population, 0) AS amount_per_1000
FROM money LEFT JOIN people USING (town_code, year)
