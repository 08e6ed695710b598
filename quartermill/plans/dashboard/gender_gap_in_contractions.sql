WITH output AS (${real_gdp}),
phases AS (
    SELECT
        later.territory_id, later.year,
        if(round(sum(later.gdp - earlier.gdp), 3) < 0, 'contraction', 'growth') AS phase
    FROM output later
    JOIN output earlier
        ON earlier.territory_id = later.territory_id AND earlier.province = later.province
        AND earlier.year = later.year - 1
    GROUP BY ALL
),
gaps AS (
    SELECT territory_id, year(quarter_start) AS year, avg(gap_pp) AS gap
    FROM (${gender_gap})
    WHERE gap_pp IS NOT NULL
    GROUP BY ALL
)
SELECT territory_id, phase, count(*) AS years, avg(gap) AS mean_gap_pp
FROM phases JOIN gaps USING (territory_id, year)
GROUP BY ALL
