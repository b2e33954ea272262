WITH used AS (
    SELECT * FROM estimates WHERE series = 'province' AND is_regular AND population IS NOT NULL
), whole AS (
    SELECT ref_date, max(population) FILTER (geo = 'Canada') AS national_total FROM used GROUP BY ALL
), parts AS (
    SELECT ref_date, listed_code, max(population) AS population FROM used WHERE listed_code IS NOT NULL GROUP BY ALL
)
SELECT ref_date, national_total, coalesce(sum(population), 0)::BIGINT AS provincial_total,
       count(population)::INTEGER AS n_provinces, national_total - provincial_total AS difference
FROM whole LEFT JOIN parts USING (ref_date)
GROUP BY ref_date, national_total
