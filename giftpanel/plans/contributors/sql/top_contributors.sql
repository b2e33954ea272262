SELECT year, recipient_party, contributor_name, postal_code,
       sum(amount)::DECIMAL(28, 2) AS amount, count(*) AS n_records,
       rank() OVER (PARTITION BY year, recipient_party ORDER BY sum(amount) DESC)::INTEGER AS place
FROM named_gifts
WHERE year IS NOT NULL AND amount IS NOT NULL AND recipient_party <> ''
GROUP BY year, recipient_party, contributor_name, postal_code
QUALIFY place <= 10
