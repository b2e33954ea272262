SELECT record_id, concat_ws(
    ',',
    CASE WHEN year IS NULL THEN 'no_year' END,
    CASE WHEN year > 2019 THEN 'future_year' END,
    CASE WHEN amount IS NULL THEN 'no_amount' END,
    CASE WHEN code IS NULL OR code NOT IN (SELECT province_code FROM province_codes) THEN 'unknown_province' END,
    CASE WHEN recipient_party IS NULL OR recipient_party = '' THEN 'no_party' END
) AS reasons
FROM gifts
WHERE reasons <> ''
