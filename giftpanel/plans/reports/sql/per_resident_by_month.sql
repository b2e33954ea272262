WITH money AS (
    SELECT code AS province_code, date_trunc('month', received_on)::DATE AS month_start,
           sum(amount)::DECIMAL(28, 2) AS amount
    FROM gifts
    WHERE received_on IS NOT NULL AND code IN (SELECT province_code FROM province_codes)
    GROUP BY ALL
), people AS (
    SELECT listed_code AS province_code, try_cast(ref_date || '-01' AS DATE) AS month_start, ref_date,
           max(population) AS population
    FROM estimates
    WHERE series = 'province' AND is_regular AND population > 0
    GROUP BY ALL
)
SELECT province_code, month_start, amount, ref_date, population, amount * 1000 / population AS amount_per_1000
FROM money ASOF LEFT JOIN people USING (province_code, month_start)
