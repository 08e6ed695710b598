WITH labour AS (${current_labour})
SELECT
    l.territory_id, l.province, l.quarter_start, l.unemployment_rate,
    earlier.unemployment_rate AS previous_rate,
    l.unemployment_rate - earlier.unemployment_rate AS change_pp
FROM labour l
LEFT JOIN labour earlier
    ON earlier.territory_id = l.territory_id AND earlier.province = l.province
    AND earlier.quarter_start = l.quarter_start - INTERVAL 3 MONTH
