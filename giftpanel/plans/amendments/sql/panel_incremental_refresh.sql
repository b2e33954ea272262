SELECT year, code AS contributor_province_code, electoral_district, recipient_party,
       count(*) AS n_records, sum(amount)::DECIMAL(28, 2) AS monetary_amount
FROM amended_gifts
GROUP BY ALL
