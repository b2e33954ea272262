WITH months AS (
    SELECT DISTINCT contributor_name, postal_code, recipient_id, amount, date_trunc('month', received_on)::DATE AS m
    FROM named_gifts
    WHERE recipient_id IS NOT NULL AND amount > 0 AND received_on IS NOT NULL
), islands AS (
    SELECT *, year(m) * 12 + month(m)
              - row_number() OVER (PARTITION BY contributor_name, postal_code, recipient_id, amount ORDER BY m) AS run
    FROM months
)
SELECT contributor_name, postal_code, recipient_id, amount,
       min(m) AS first_month, max(m) AS last_month, count(*)::INTEGER AS n_months
FROM islands
GROUP BY contributor_name, postal_code, recipient_id, amount, run
HAVING count(*) >= 6
