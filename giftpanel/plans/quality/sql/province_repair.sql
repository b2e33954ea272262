WITH spellings AS (
    SELECT code, regexp_replace(code, '[[:space:]]', '', 'g') AS stem, count(*) AS n_records
    FROM gifts
    WHERE code IS NOT NULL
    GROUP BY ALL
), names AS (
    SELECT province_code, regexp_replace(lower(province_name), '[[:space:]]', '', 'g') AS name FROM province_codes
), tried AS (
    SELECT *,
           (SELECT min(province_code) FROM names WHERE province_code = stem) AS by_code,
           (SELECT first(province_code ORDER BY levenshtein(name, stem), province_code) FROM names
            WHERE length(stem) >= 5 AND levenshtein(name, stem) <= 2) AS by_name,
           (SELECT CASE WHEN count(DISTINCT province_code) = 1 THEN min(province_code) END FROM names
            WHERE length(stem) >= 3 AND starts_with(name, stem)) AS by_prefix
    FROM spellings
)
SELECT code AS contributor_province_code, coalesce(by_code, by_name, by_prefix) AS province_code,
       CASE WHEN by_code IS NOT NULL THEN 'code' WHEN by_name IS NOT NULL THEN 'name'
            WHEN by_prefix IS NOT NULL THEN 'prefix' ELSE 'none' END AS matched_by,
       n_records
FROM tried
