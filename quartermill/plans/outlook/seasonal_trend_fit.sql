WITH placed AS (
    SELECT series, y, quarter(date) AS season, date - min(date) OVER (PARTITION BY series) AS x
    FROM (${rate_points})
),
centred AS (
    SELECT
        *,
        count(*) OVER same_season AS season_points,
        x - avg(x) OVER same_season AS dx,
        y - avg(y) OVER same_season AS dy
    FROM placed
    WINDOW same_season AS (PARTITION BY series, season)
),
slopes AS (
    SELECT series, sum(dx * dy) / sum(dx * dx) AS slope
    FROM centred
    GROUP BY series
    HAVING count(DISTINCT season) = 4 AND min(season_points) >= 2
),
fits AS (
    SELECT
        series, slope,
        count(*)::INTEGER AS n,
        avg(y - slope * x) FILTER (season = 1) AS a1,
        avg(y - slope * x) FILTER (season = 2) AS a2,
        avg(y - slope * x) FILTER (season = 3) AS a3,
        avg(y - slope * x) FILTER (season = 4) AS a4,
        sum((dy - slope * dx) ^ 2) AS sse
    FROM centred JOIN slopes USING (series)
    GROUP BY ALL
)
SELECT
    series.*,
    n,
    (a1 + a2 + a3 + a4) / 4 AS level,
    91 * slope AS slope_per_quarter_pp,
    a1 - level AS effect_q1,
    a2 - level AS effect_q2,
    a3 - level AS effect_q3,
    a4 - level AS effect_q4,
    sqrt(sse / (n - 5)) AS residual_se
FROM fits
