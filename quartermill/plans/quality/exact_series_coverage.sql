-- The exact counts that series_coverage_approx estimates.
SELECT
    coalesce(year(quarter_start)::VARCHAR, 'all') AS period,
    count(DISTINCT territory_id) AS territories,
    count(DISTINCT (territory_id, province)) AS provinces,
    count(DISTINCT (territory_id, province, sector)) AS series
FROM (${reported_employment})
GROUP BY ROLLUP (year(quarter_start))
