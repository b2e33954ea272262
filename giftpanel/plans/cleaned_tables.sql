-- The cleaned forms of the input tables, for the cross-checks to build on.
WITH deliveries AS NOT MATERIALIZED (
    SELECT * FROM contribution_records
    UNION ALL BY NAME
    SELECT * FROM contribution_amendments
),
date_parts AS NOT MATERIALIZED (
    SELECT *, regexp_extract(
        coalesce(received_date, fiscal_date),
        '(?s)^[[:space:]]*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?[[:space:]]*$',
        ['y', 'm', 'd']
    ) AS parts
    FROM deliveries
),
dated AS NOT MATERIALIZED (
    SELECT *, try_cast(
        nullif(parts.y, '') || '-' || coalesce(nullif(parts.m, ''), '1') || '-' || coalesce(nullif(parts.d, ''), '1')
        AS DATE
    ) AS contribution_date
    FROM date_parts
),
cleaned AS NOT MATERIALIZED (
    SELECT record_id, recipient_id, political_entity, filed_at, amendment_id, amended_at, change_kind,
           contribution_date,
           CASE WHEN received_date IS NOT NULL THEN 'received' WHEN fiscal_date IS NOT NULL THEN 'fiscal' END
               AS date_source,
           CASE WHEN received_date IS NOT NULL THEN contribution_date END AS received_on,
           year(contribution_date)::INTEGER AS year,
           trim(regexp_replace(lower(contributor_province), '[^a-z0-9_[:space:]]', '', 'g'), ' ') AS code,
           trim(electoral_district, ' ') AS electoral_district,
           trim(recipient_party, ' ') AS recipient_party,
           trim(contributor_city, ' ') AS city,
           nullif(lower(trim(contributor_name, ' ')), '') AS contributor_name,
           nullif(upper(replace(postal_code, ' ', '')), '') AS postal_code,
           try_cast(regexp_extract(
               monetary_amount, '^[[:space:]]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[[:space:]]*$', 1
           ) AS DECIMAL(18, 2)) AS amount
    FROM dated
),
gifts AS NOT MATERIALIZED (
    SELECT * FROM cleaned WHERE amendment_id IS NULL
),
named_gifts AS NOT MATERIALIZED (
    SELECT * FROM gifts WHERE contributor_name IS NOT NULL AND postal_code IS NOT NULL
),
last_amendments AS NOT MATERIALIZED (
    SELECT * FROM cleaned
    WHERE amendment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY amended_at DESC, amendment_id DESC) = 1
),
amended_gifts AS NOT MATERIALIZED (
    SELECT * FROM gifts WHERE record_id NOT IN (SELECT record_id FROM contribution_amendments)
    UNION ALL
    SELECT * FROM last_amendments WHERE change_kind <> 'withdraw'
),
panel AS NOT MATERIALIZED (
    SELECT year, code AS contributor_province_code, electoral_district, recipient_party,
           sum(amount)::DECIMAL(28, 2) AS monetary_amount
    FROM gifts
    GROUP BY ALL
),
coded_estimates AS NOT MATERIALIZED (
    SELECT 'province' AS series, e.*, c.province_code AS listed_code
    FROM population_estimates e LEFT JOIN province_codes c ON e.geo = c.province_name
    UNION ALL BY NAME
    SELECT 'town' AS series, e.*, c.town_code AS listed_code
    FROM town_estimates e LEFT JOIN town_codes c ON e.geo = c.town_name
),
estimates AS NOT MATERIALIZED (
    SELECT series, geo, ref_date, released_at, listed_code,
           coalesce(listed_code, geo) AS code,
           try_cast(regexp_extract(ref_date, '^\d{4}') AS INTEGER) AS year,
           substr(ref_date, 6, 7) AS month,
           regexp_full_match(ref_date, '\d{4}-(01|04|07|10)') AS is_regular,
           try_cast(regexp_extract(estimate, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS BIGINT) AS population
    FROM coded_estimates
),
last_estimates AS NOT MATERIALIZED (
    SELECT * FROM estimates
    WHERE geo <> 'Canada'
    QUALIFY rank() OVER (PARTITION BY series, year, code ORDER BY month DESC NULLS LAST) = 1
),
yearly_population AS NOT MATERIALIZED (
    SELECT year, code AS province_code, population FROM last_estimates WHERE series = 'province'
),
residents AS NOT MATERIALIZED (
    SELECT year, province_code AS code, max(population) AS population FROM yearly_population GROUP BY ALL
)
