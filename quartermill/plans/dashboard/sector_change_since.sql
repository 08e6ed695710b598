WITH changes AS (
    SELECT
        territory_id, sector, province,
        min(quarter_start) FILTER (year(quarter_start) = 2012) AS base_quarter,
        max(quarter_start) AS last_quarter,
        arg_min(employed, quarter_start) FILTER (year(quarter_start) = 2012) AS base_employed,
        arg_max(employed, quarter_start) AS last_employed,
        last_employed - base_employed AS change,
        100 * change / nullif(base_employed, 0) AS change_pct
    FROM (${reported_employment})
    GROUP BY territory_id, sector, province
    HAVING base_quarter IS NOT NULL AND year(last_quarter) > 2012
)
SELECT
    *,
    CASE
        WHEN bool_and(change < 0) OVER same_sector THEN 'all_down'
        WHEN bool_and(change > 0) OVER same_sector THEN 'all_up'
        ELSE 'mixed'
    END AS sector_pattern
FROM changes
WINDOW same_sector AS (PARTITION BY territory_id, sector)
