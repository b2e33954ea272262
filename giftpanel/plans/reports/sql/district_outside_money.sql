WITH placed AS (
    SELECT * FROM gifts
    WHERE year IS NOT NULL AND amount > 0 AND electoral_district <> ''
      AND code IN (SELECT province_code FROM province_codes)
),
homes AS (
    SELECT DISTINCT ON (electoral_district) electoral_district, code AS home_province_code
    FROM placed
    GROUP BY electoral_district, code
    ORDER BY electoral_district, count(*) DESC, code
),
sums AS (
    SELECT electoral_district, year, home_province_code,
           sum(amount)::DECIMAL(28, 2) AS amount,
           coalesce(sum(amount) FILTER (WHERE code <> home_province_code), 0)::DECIMAL(28, 2) AS outside_amount
    FROM placed JOIN homes USING (electoral_district)
    GROUP BY ALL
)
SELECT *, outside_amount / amount AS outside_share FROM sums
