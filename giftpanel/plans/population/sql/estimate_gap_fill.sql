WITH known AS (
    SELECT listed_code AS town_code, year * 4 + try_cast(month AS INTEGER) // 3 AS q,
           first(population ORDER BY released_at DESC, population DESC)::DOUBLE AS figure
    FROM estimates
    WHERE series = 'town' AND listed_code IS NOT NULL AND is_regular AND population IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT town_code, unnest(generate_series(min(q), max(q))) AS q FROM known GROUP BY town_code
)
SELECT c.town_code, printf('%04d-%02d', c.q // 4, c.q % 4 * 3 + 1) AS ref_date,
       CASE WHEN a.q = c.q THEN a.figure ELSE a.figure + (b.figure - a.figure) * (c.q - a.q) / (b.q - a.q) END
           AS population,
       a.q <> c.q AS interpolated
FROM calendar c
ASOF JOIN known a ON c.town_code = a.town_code AND c.q >= a.q
ASOF JOIN known b ON c.town_code = b.town_code AND c.q <= b.q
