WITH used AS (
    SELECT record_id, recipient_id, amount FROM gifts WHERE recipient_id IS NOT NULL AND amount > 0
), medians AS (
    SELECT recipient_id, list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_amount
    FROM used
    GROUP BY recipient_id
    HAVING count(*) >= 10
)
SELECT record_id, recipient_id, amount, median_amount
FROM used JOIN medians USING (recipient_id)
WHERE amount >= 20 * median_amount::DECIMAL(28, 2)
