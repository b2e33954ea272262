SELECT year, recipient_party, count(*) AS n_records, sum(amount)::DECIMAL(28, 2) AS amount
FROM amended_gifts
GROUP BY ALL
