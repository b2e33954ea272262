SELECT contributor_name, postal_code, recipient_id, received_on, amount,
       min(record_id) AS first_record_id, count(DISTINCT record_id) AS n_ids,
       (amount::DECIMAL(28, 2) * (count(DISTINCT record_id) - 1))::DECIMAL(28, 2) AS excess_amount
FROM named_gifts
WHERE recipient_id IS NOT NULL AND received_on IS NOT NULL AND amount IS NOT NULL
GROUP BY contributor_name, postal_code, recipient_id, received_on, amount
HAVING n_ids > 1
