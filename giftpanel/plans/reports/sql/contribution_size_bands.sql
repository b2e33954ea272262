SELECT year, recipient_party,
       CASE WHEN amount <= 20 THEN 0 WHEN amount <= 200 THEN 20 WHEN amount <= 500 THEN 200
            WHEN amount <= 1000 THEN 500 ELSE 1000 END AS band_floor,
       count(*) AS n_records, sum(amount)::DECIMAL(28, 2) AS amount,
       sum(amount) / sum(sum(amount)) OVER (PARTITION BY year, recipient_party) AS share
FROM gifts
WHERE amount > 0
GROUP BY year, recipient_party, band_floor
