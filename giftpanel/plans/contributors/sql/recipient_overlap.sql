WITH bases AS (
    SELECT *, count(*) OVER (PARTITION BY recipient_id) AS size
    FROM (SELECT DISTINCT recipient_id, contributor_name, postal_code FROM named_gifts)
), pairs AS (
    SELECT a.recipient_id, b.recipient_id AS other_recipient_id, count(*) AS n_shared,
           count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM bases a JOIN bases b USING (contributor_name, postal_code)
    WHERE a.recipient_id <> b.recipient_id
    GROUP BY a.recipient_id, b.recipient_id, a.size, b.size
    HAVING count(*) >= 2
)
SELECT *, row_number() OVER (PARTITION BY recipient_id ORDER BY jaccard DESC, other_recipient_id)::INTEGER AS place
FROM pairs
QUALIFY place <= 5
