WITH levels AS (
    SELECT territory_id, sector, year(quarter_start) AS year, avg(amount) AS level
    FROM (${published_sector_totals})
    GROUP BY ALL
)
SELECT
    later.territory_id, later.sector,
    count(*) AS years_compared,
    count(*) FILTER (round(later.level - earlier.level, 6) > 0) AS years_up,
    count(*) FILTER (round(later.level - earlier.level, 6) < 0) AS years_down,
    years_up = years_compared AS always_growing
FROM levels later
JOIN levels earlier
    ON earlier.territory_id = later.territory_id AND earlier.sector = later.sector
    AND earlier.year = later.year - 1
GROUP BY later.territory_id, later.sector
