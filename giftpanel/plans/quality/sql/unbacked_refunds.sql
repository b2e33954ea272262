WITH balances AS (
    SELECT contributor_name, postal_code, recipient_id, contribution_date,
           sum(amount) OVER (
               PARTITION BY contributor_name, postal_code, recipient_id ORDER BY contribution_date
           ) AS balance
    FROM named_gifts
    WHERE recipient_id IS NOT NULL AND contribution_date IS NOT NULL AND amount IS NOT NULL
)
SELECT contributor_name, postal_code, recipient_id,
       min(contribution_date) AS overdrawn_on, (-min(balance))::DECIMAL(28, 2) AS shortfall
FROM balances
WHERE balance < 0
GROUP BY ALL
