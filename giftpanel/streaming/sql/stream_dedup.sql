SELECT record_id,
       received_date, fiscal_date, contributor_province, electoral_district, recipient_party, monetary_amount
FROM (SELECT DISTINCT * EXCLUDE (filed_at) FROM contribution_records)
