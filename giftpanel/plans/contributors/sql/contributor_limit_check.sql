WITH running AS (
    SELECT *, sum(amount) OVER (
        PARTITION BY contributor_name, postal_code, year, recipient_party ORDER BY contribution_date
    ) AS so_far
    FROM named_gifts
    WHERE year IS NOT NULL AND amount IS NOT NULL AND recipient_party <> ''
)
SELECT contributor_name, postal_code, year, recipient_party, sum(amount)::DECIMAL(28, 2) AS amount,
       min(contribution_date) FILTER (so_far > 1500) AS crossed_on
FROM running
GROUP BY ALL
HAVING sum(running.amount) > 1500
