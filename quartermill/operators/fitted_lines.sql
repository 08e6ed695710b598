-- A least-squares line per series of points(series, date, y), with residuals summed one by one.
WITH placed AS (
    SELECT *, (date - min(date) OVER (PARTITION BY series))::DOUBLE AS x
    FROM points
    WHERE y IS NOT NULL AND date >= DATE '2015-01-01'
),
lines AS (
    SELECT
        series,
        count(*)::INTEGER AS n,
        min(date) AS first_quarter,
        max(date) AS last_quarter,
        arg_max(y, date) AS last_y,
        max(x) AS max_x,
        avg(x) AS mean_x,
        avg(y) AS mean_y,
        min(y) = max(y) AS is_constant,
        if(is_constant, 0, regr_slope(y, x)) AS slope,
        if(is_constant, min(y), regr_intercept(y, x)) AS intercept
    FROM placed
    GROUP BY series
    HAVING count(*) >= 8
),
sums AS (
    SELECT
        series,
        sum((x - mean_x) ^ 2) AS sxx,
        sum((y - mean_y) ^ 2) AS sst,
        sum((y - intercept - slope * x) ^ 2) AS sse
    FROM placed JOIN lines USING (series)
    GROUP BY series
)
SELECT
    *,
    91 * slope AS q,
    sqrt(sse / (n - 2)) AS s,
    if(is_constant, 1, 1 - sse / sst) AS r_squared,
    least(greatest(intercept + slope * (max_x + 728), 0), 100) AS outlook,
    CASE WHEN q < -0.3 THEN 'Improving' WHEN q > 0.3 THEN 'Worsening' ELSE 'Stable' END AS direction
FROM lines JOIN sums USING (series)
