WITH sums AS (
    SELECT year, code AS province_code, recipient_party, sum(amount)::DECIMAL(28, 2) AS amount
    FROM gifts
    WHERE year IS NOT NULL AND amount IS NOT NULL AND recipient_party <> ''
      AND code IN (SELECT province_code FROM province_codes)
    GROUP BY ALL
)
SELECT s.*,
       s.amount / nullif(sum(s.amount) OVER (PARTITION BY s.year, s.province_code), 0) AS share,
       p.amount AS previous_amount,
       CASE WHEN p.amount > 0 THEN (s.amount - p.amount) / p.amount END AS growth
FROM sums s
LEFT JOIN sums p ON (p.year + 1, p.province_code, p.recipient_party) = (s.year, s.province_code, s.recipient_party)
