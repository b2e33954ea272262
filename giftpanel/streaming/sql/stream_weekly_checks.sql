SELECT filed_at::DATE - dayofweek(filed_at)::INTEGER AS week_start, count(*) AS n_records,
       count(*) FILTER (year > year(filed_at)) AS n_future_years,
       count(*) FILTER (year IS NULL) AS n_no_year,
       count(*) FILTER (amount IS NULL) AS n_no_amount,
       n_future_years > 0 AS warned
FROM gifts
GROUP BY week_start
