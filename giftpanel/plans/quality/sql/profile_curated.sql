-- A row of nulls changes no statistic, and keeps the columns of an empty table in the result.
WITH money AS (FROM panel UNION ALL BY NAME SELECT NULL AS year),
people AS (FROM yearly_population UNION ALL BY NAME SELECT NULL AS year),
cells (table_name, column_name, number, label) AS (
    SELECT 'contributions', 'year', year::DOUBLE, NULL::VARCHAR FROM money
    UNION ALL SELECT 'contributions', 'contributor_province_code', NULL, contributor_province_code FROM money
    UNION ALL SELECT 'contributions', 'electoral_district', NULL, electoral_district FROM money
    UNION ALL SELECT 'contributions', 'recipient_party', NULL, recipient_party FROM money
    UNION ALL SELECT 'contributions', 'monetary_amount', monetary_amount::DOUBLE, NULL FROM money
    UNION ALL SELECT 'population', 'year', year::DOUBLE, NULL FROM people
    UNION ALL SELECT 'population', 'province_code', NULL, province_code FROM people
    UNION ALL SELECT 'population', 'population', population::DOUBLE, NULL FROM people
)
SELECT table_name, column_name, count(number) + count(label) AS n_filled,
       avg(number) AS mean, stddev_samp(number) AS stddev, min(number) AS min_number, max(number) AS max_number,
       min(label) AS min_text, max(label) AS max_text
FROM cells
GROUP BY ALL
