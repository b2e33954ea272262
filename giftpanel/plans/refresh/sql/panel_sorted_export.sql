SELECT row_number() OVER (
           ORDER BY year NULLS FIRST, electoral_district NULLS FIRST, recipient_party NULLS FIRST,
                    contributor_province_code NULLS FIRST
       ) AS row_no, *
FROM panel
