WITH labelled AS (
    SELECT recipient_id, list_transform(
        [recipient_name, political_entity, recipient_party, electoral_district],
        lambda label: nullif(trim(label, ' '), '')
    ) AS labels
    FROM contribution_records
    WHERE recipient_id IS NOT NULL
), votes AS (
    SELECT recipient_id, place, labels[place] AS label, count(labels[place]) AS n
    FROM labelled, range(1, 5) AS places(place)
    GROUP BY ALL
), winners AS (
    SELECT recipient_id, place, first(label ORDER BY n DESC, label) AS label FROM votes GROUP BY ALL
), settled AS (
    SELECT recipient_id, list(label ORDER BY place) AS won FROM winners GROUP BY ALL
), compared AS (
    SELECT recipient_id, won, count(*) FILTER (
        labels[1] <> won[1] OR labels[2] <> won[2] OR labels[3] <> won[3] OR labels[4] <> won[4]
    ) AS n_conflicts
    FROM labelled JOIN settled USING (recipient_id)
    GROUP BY ALL
)
SELECT recipient_id, won[1] AS recipient_name, won[2] AS political_entity, won[3] AS recipient_party,
       won[4] AS electoral_district, count(*) AS n_records, n_conflicts,
       count(DISTINCT postal_code || ' ' || contributor_name) AS n_contributors,
       sum(amount)::DECIMAL(28, 2) AS amount, min(filed_at) AS first_filed_at, max(filed_at) AS last_filed_at
FROM gifts JOIN compared USING (recipient_id)
GROUP BY recipient_id, won, n_conflicts
