SELECT year, recipient_party,
       coalesce(sum(amount) FILTER (code = 'ab'), 0)::DECIMAL(28, 2) AS amount_ab,
       coalesce(sum(amount) FILTER (code = 'bc'), 0)::DECIMAL(28, 2) AS amount_bc,
       coalesce(sum(amount) FILTER (code = 'mb'), 0)::DECIMAL(28, 2) AS amount_mb,
       coalesce(sum(amount) FILTER (code = 'nb'), 0)::DECIMAL(28, 2) AS amount_nb,
       coalesce(sum(amount) FILTER (code = 'nl'), 0)::DECIMAL(28, 2) AS amount_nl,
       coalesce(sum(amount) FILTER (code = 'ns'), 0)::DECIMAL(28, 2) AS amount_ns,
       coalesce(sum(amount) FILTER (code = 'nt'), 0)::DECIMAL(28, 2) AS amount_nt,
       coalesce(sum(amount) FILTER (code = 'nu'), 0)::DECIMAL(28, 2) AS amount_nu,
       coalesce(sum(amount) FILTER (code = 'on'), 0)::DECIMAL(28, 2) AS amount_on,
       coalesce(sum(amount) FILTER (code = 'pe'), 0)::DECIMAL(28, 2) AS amount_pe,
       coalesce(sum(amount) FILTER (code = 'qc'), 0)::DECIMAL(28, 2) AS amount_qc,
       coalesce(sum(amount) FILTER (code = 'sk'), 0)::DECIMAL(28, 2) AS amount_sk,
       coalesce(sum(amount) FILTER (code = 'yt'), 0)::DECIMAL(28, 2) AS amount_yt,
       coalesce(sum(amount) FILTER (
           coalesce(code, '') NOT IN ('ab', 'bc', 'mb', 'nb', 'nl', 'ns', 'nt', 'nu', 'on', 'pe', 'qc', 'sk', 'yt')
       ), 0)::DECIMAL(28, 2) AS amount_other
FROM gifts
GROUP BY ALL
