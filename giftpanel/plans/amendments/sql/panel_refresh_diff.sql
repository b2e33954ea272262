WITH filed AS (
    SELECT {'year': year, 'code': code, 'district': electoral_district, 'party': recipient_party} AS cell,
           sum(amount)::DECIMAL(28, 2) AS old_amount, true AS is_old
    FROM gifts
    GROUP BY cell
), amended AS (
    SELECT {'year': year, 'code': code, 'district': electoral_district, 'party': recipient_party} AS cell,
           sum(amount)::DECIMAL(28, 2) AS new_amount, true AS is_new
    FROM amended_gifts
    GROUP BY cell
), compared AS (
    SELECT coalesce(filed.cell, amended.cell) AS cell, old_amount, new_amount,
           CASE WHEN is_old IS NULL THEN 'added' WHEN is_new IS NULL THEN 'removed'
                WHEN old_amount IS DISTINCT FROM new_amount THEN 'changed' END AS change_kind
    FROM filed FULL JOIN amended ON filed.cell IS NOT DISTINCT FROM amended.cell
)
SELECT cell.year AS year, cell.code AS contributor_province_code, cell.district AS electoral_district,
       cell.party AS recipient_party, change_kind, old_amount, new_amount
FROM compared
WHERE change_kind IS NOT NULL
