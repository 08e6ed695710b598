WITH industry AS (${reported_employment}),
levels AS (
    SELECT 'province_sector' AS level, * FROM industry
    UNION ALL SELECT 'province', * REPLACE ('All' AS sector) FROM industry
    UNION ALL SELECT 'sector', * REPLACE ('All' AS province) FROM industry
    UNION ALL SELECT 'territory', * REPLACE ('All' AS sector, 'All' AS province) FROM industry
)
SELECT
    territory_id, year(quarter_start)::INTEGER AS year, level, province, sector,
    count(*) AS quarters,
    avg(total) AS mean_employed,
    arg_max(total, quarter_start) AS closing_employed
FROM (SELECT * EXCLUDE (employed), sum(employed) AS total FROM levels GROUP BY ALL)
GROUP BY ALL
