WITH active AS (
    SELECT DISTINCT contributor_name, postal_code, recipient_party, year,
           min(year) OVER (PARTITION BY contributor_name, postal_code, recipient_party) AS cohort_year
    FROM named_gifts
    WHERE recipient_party <> '' AND amount > 0 AND year BETWEEN 2004 AND 2019
)
SELECT recipient_party, cohort_year, year, count(*) AS n_contributors,
       count(*) / first_value(count(*)) OVER (PARTITION BY recipient_party, cohort_year ORDER BY year) AS retention
FROM active
GROUP BY recipient_party, cohort_year, year
