WITH daily AS (
    SELECT recipient_party, received_on, sum(amount)::DECIMAL(28, 2) AS amount
    FROM gifts
    WHERE recipient_party <> '' AND amount IS NOT NULL AND received_on <= DATE '2019-11-20'
    GROUP BY ALL
)
SELECT *,
       sum(amount) OVER (
           PARTITION BY recipient_party ORDER BY received_on RANGE INTERVAL 27 DAYS PRECEDING
       )::DECIMAL(28, 2) AS amount_28_days,
       sum(amount) OVER (
           PARTITION BY recipient_party, year(received_on) ORDER BY received_on
       )::DECIMAL(28, 2) AS amount_year_to_date
FROM daily
