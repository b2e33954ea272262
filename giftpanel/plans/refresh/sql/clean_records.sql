SELECT record_id, contribution_date, date_source, year, code AS contributor_province_code,
       electoral_district, recipient_party, amount AS monetary_amount
FROM gifts
