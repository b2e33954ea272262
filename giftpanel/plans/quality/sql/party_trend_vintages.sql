SELECT vintage, year, recipient_party, count(*) AS n_records,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount,
       coalesce(sum(amount) FILTER (year(filed_at) = vintage), 0)::DECIMAL(28, 2) AS added_amount
FROM gifts
JOIN (SELECT DISTINCT year(filed_at)::INTEGER AS vintage FROM contribution_records) ON year(filed_at) <= vintage
GROUP BY vintage, year, recipient_party
