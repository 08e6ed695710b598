SELECT
    territory_id,
    count(*) AS quarters,
    avg(gap_pp) AS mean_gap_pp,
    91 * regr_slope(gap_pp, quarter_start - DATE '2012-01-01') AS slope_per_quarter_pp
FROM (${youth_gap})
WHERE gap_pp IS NOT NULL AND year(quarter_start) >= 2012
GROUP BY territory_id
HAVING count(*) >= 8
