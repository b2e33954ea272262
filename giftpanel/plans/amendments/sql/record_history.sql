WITH versions AS (
    SELECT record_id, 0 AS version_no, 'filed' AS change_kind,
           first(amount ORDER BY filed_at, amount DESC NULLS LAST) AS amount, min(filed_at) AS valid_from
    FROM gifts
    GROUP BY record_id
    UNION ALL
    SELECT DISTINCT record_id, dense_rank() OVER (PARTITION BY record_id ORDER BY amended_at, amendment_id)::INTEGER,
           change_kind, amount, amended_at
    FROM cleaned
    WHERE amendment_id IS NOT NULL
)
SELECT *, lead(valid_from) OVER (PARTITION BY record_id ORDER BY version_no) AS valid_to
FROM versions
