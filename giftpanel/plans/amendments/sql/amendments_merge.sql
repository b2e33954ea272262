WITH deciding AS (
    SELECT * FROM contribution_amendments
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY amended_at DESC, amendment_id DESC) = 1
), remaining AS (
    SELECT * FROM contribution_records ANTI JOIN deciding USING (record_id)
    UNION ALL BY NAME
    SELECT * FROM deciding WHERE change_kind <> 'withdraw'
)
SELECT record_id, amendment_id,
       received_date, fiscal_date, contributor_province, electoral_district, recipient_party, monetary_amount
FROM remaining
