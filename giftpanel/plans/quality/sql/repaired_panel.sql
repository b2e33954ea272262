WITH names AS (
    SELECT province_code, regexp_replace(lower(province_name), '[[:space:]]', '', 'g') AS name FROM province_codes
), provinces AS (
    SELECT code, coalesce(
               (SELECT min(province_code) FROM names WHERE province_code = stem),
               (SELECT first(province_code ORDER BY levenshtein(name, stem), province_code) FROM names
                WHERE length(stem) >= 5 AND levenshtein(name, stem) <= 2),
               (SELECT CASE WHEN count(DISTINCT province_code) = 1 THEN min(province_code) END FROM names
                WHERE length(stem) >= 3 AND starts_with(name, stem))
           ) AS official
    FROM (SELECT DISTINCT code, regexp_replace(code, '[[:space:]]', '', 'g') AS stem FROM gifts)
), labels AS (
    SELECT kind, label, count(*) AS n, regexp_replace(lower(strip_accents(label)), '[^a-z0-9]', '', 'g') AS folded
    FROM (
        SELECT 'district' AS kind, electoral_district AS label FROM gifts
        UNION ALL
        SELECT 'party', recipient_party FROM gifts
    )
    GROUP BY kind, label
), united AS (
    SELECT kind, label, first_value(label) OVER (PARTITION BY kind, folded ORDER BY n DESC, label) AS most_used
    FROM labels
    WHERE folded <> ''
)
SELECT g.year,
       coalesce(c.official, g.code) AS contributor_province_code,
       coalesce(d.most_used, g.electoral_district) AS electoral_district,
       coalesce(p.most_used, g.recipient_party) AS recipient_party,
       count(*) AS n_records, sum(g.amount)::DECIMAL(28, 2) AS monetary_amount
FROM gifts g
LEFT JOIN provinces c ON c.code = g.code
LEFT JOIN united d ON d.kind = 'district' AND d.label = g.electoral_district
LEFT JOIN united p ON p.kind = 'party' AND p.label = g.recipient_party
GROUP BY 1, 2, 3, 4
