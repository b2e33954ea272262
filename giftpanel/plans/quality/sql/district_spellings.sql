WITH spellings AS (
    SELECT electoral_district, count(*) AS n_records,
           regexp_replace(lower(strip_accents(electoral_district)), '[^a-z0-9]', '', 'g') AS folded
    FROM gifts
    GROUP BY electoral_district
)
SELECT electoral_district,
       first_value(electoral_district) OVER (PARTITION BY folded ORDER BY n_records DESC, electoral_district)
           AS canonical_district,
       n_records
FROM spellings
WHERE folded <> ''
