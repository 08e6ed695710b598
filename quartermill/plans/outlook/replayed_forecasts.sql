-- Each past forecast whose outcome is known, refitted from all points up to its origin.
WITH points AS (${rate_points}),
known AS (
    SELECT o.series, o.date AS origin, o.y AS origin_y, past.date - o.date AS x, past.y
    FROM points o JOIN points past ON past.series = o.series AND past.date <= o.date
),
fitted AS (
    SELECT
        *,
        regr_slope(y, x) OVER fit AS slope,
        regr_intercept(y, x) OVER fit AS level,
        avg(x) OVER fit AS mean_x
    FROM known
    WINDOW fit AS (PARTITION BY series, origin)
),
origins AS (
    SELECT
        series, origin, origin_y, slope, level, mean_x,
        count(*) AS n,
        sum((x - mean_x) ^ 2) AS sxx,
        sum((y - level - slope * x) ^ 2) AS sse
    FROM fitted
    GROUP BY ALL
    HAVING count(*) >= 8
)
SELECT
    o.series.territory_id,
    date_diff('quarter', origin, later.date)::INTEGER AS step,
    least(greatest(level + slope * 91 * step, 0), 100) - later.y AS miss,
    origin_y - later.y AS naive_miss,
    t * sqrt(sse / (n - 2) * (1 + 1 / n + (91 * step - mean_x) ^ 2 / sxx)) AS margin
FROM origins o
JOIN points later ON later.series = o.series
JOIN (${t_critical_values}) ON dof = n - 2
WHERE step BETWEEN 1 AND 8
