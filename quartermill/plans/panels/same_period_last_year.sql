WITH industry AS (SELECT DISTINCT * FROM industry_reports)
SELECT
    i.*,
    earlier.employed AS employed_last_year,
    i.employed - earlier.employed AS change,
    100 * (i.employed - earlier.employed) / nullif(earlier.employed, 0) AS growth_pct
FROM industry i
LEFT JOIN industry earlier
    ON earlier.territory_id = i.territory_id AND earlier.sector = i.sector
    AND earlier.province = i.province
    AND earlier.quarter_start = i.quarter_start - INTERVAL 12 MONTH
