SELECT *
FROM (
    SELECT
        territory_id, sheet, province, category, metric, date AS period_start, release_id,
        avg(if(sheet IN ('Table 2', 'Table7c'), spaced_number, number)) AS value
    FROM (${readings})
    GROUP BY ALL
)
QUALIFY release_id = max(release_id) OVER (
    PARTITION BY territory_id, sheet, province, category, metric, period_start
)
