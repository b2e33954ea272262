SELECT year, recipient_party, round(sum(monetary_amount))::BIGINT AS amount
FROM panel
GROUP BY ALL
ORDER BY recipient_party NULLS LAST, year NULLS LAST
