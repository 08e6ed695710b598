WITH RECURSIVE placed AS (
    SELECT series, y, (date - min(date) OVER (PARTITION BY series))::DOUBLE AS x
    FROM (${rate_points})
),
plain AS (
    SELECT
        series, count(*)::INTEGER AS n, max(x) AS max_x,
        regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM placed
    GROUP BY series
    HAVING count(*) >= 8
),
refitted(series, refits, slope, intercept) AS (
    SELECT series, 0, slope, intercept FROM plain
    UNION ALL
    SELECT
        series,
        refits + 1,
        (sum(w) * sum(w * x * y) - sum(w * x) * sum(w * y))
            / (sum(w) * sum(w * x * x) - sum(w * x) ^ 2) AS new_slope,
        (sum(w * y) - new_slope * sum(w * x)) / sum(w)
    FROM (
        SELECT
            series, refits, x, y,
            abs(y - intercept - slope * x) AS residual,
            if(residual <= 2, 1, 2 / residual) AS w
        FROM refitted JOIN placed USING (series)
        WHERE refits < 10
    )
    GROUP BY series, refits
)
SELECT
    plain.series.territory_id,
    plain.series.province,
    n,
    91 * plain.slope AS plain_slope_pp,
    91 * refitted.slope AS robust_slope_pp,
    least(greatest(refitted.intercept + refitted.slope * (max_x + 728), 0), 100)
        AS projected_rate_2yrs
FROM plain JOIN refitted USING (series)
WHERE refits = 10
