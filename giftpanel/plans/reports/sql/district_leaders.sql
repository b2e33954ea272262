WITH placed AS (
    SELECT electoral_district, year, recipient_party, sum(amount)::DECIMAL(28, 2) AS amount,
           row_number() OVER (PARTITION BY electoral_district, year ORDER BY sum(amount) DESC, recipient_party)
               AS place
    FROM gifts
    WHERE year IS NOT NULL AND amount IS NOT NULL AND electoral_district <> '' AND recipient_party <> ''
    GROUP BY electoral_district, year, recipient_party
)
SELECT a.electoral_district, a.year, a.recipient_party AS leader, a.amount AS leader_amount,
       b.recipient_party AS runner_up, (a.amount - b.amount)::DECIMAL(28, 2) AS margin,
       a.recipient_party <> p.recipient_party AS flipped
FROM placed a
LEFT JOIN placed b ON b.electoral_district = a.electoral_district AND b.year = a.year AND b.place = 2
LEFT JOIN placed p ON p.electoral_district = a.electoral_district AND p.year = a.year - 1 AND p.place = 1
WHERE a.place = 1
