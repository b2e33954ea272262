SELECT grouping(year, code, electoral_district, recipient_party)::INTEGER AS rolled_up,
       year, code AS contributor_province_code, electoral_district, recipient_party,
       count(*) AS n_records, sum(amount)::DECIMAL(28, 2) AS monetary_amount
FROM gifts
GROUP BY CUBE (year, code, electoral_district, recipient_party)
HAVING count(*) > 0
