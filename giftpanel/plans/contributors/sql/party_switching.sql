WITH main AS (
    SELECT contributor_name, postal_code, year, recipient_party, sum(amount) AS given
    FROM named_gifts
    WHERE year IS NOT NULL AND recipient_party <> '' AND amount > 0
    GROUP BY contributor_name, postal_code, year, recipient_party
    QUALIFY row_number() OVER (PARTITION BY contributor_name, postal_code, year ORDER BY given DESC, recipient_party) = 1
)
SELECT b.year, a.recipient_party AS from_party, b.recipient_party AS to_party,
       count(*) AS n_contributors, sum(b.given)::DECIMAL(28, 2) AS amount
FROM main a
JOIN main b ON a.contributor_name = b.contributor_name AND a.postal_code = b.postal_code AND a.year + 1 = b.year
GROUP BY ALL
