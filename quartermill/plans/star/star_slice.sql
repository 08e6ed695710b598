WITH industry AS (
    SELECT territory_id, province, quarter_start, sum(employed) AS sector_employed
    FROM (SELECT DISTINCT * FROM industry_reports)
    GROUP BY ALL
),
neet AS (
    SELECT DISTINCT territory_id, category AS province, quarter_start, amount AS neet_thousands
    FROM indicator_reports
    WHERE metric = 'neet_thousands'
)
SELECT
    territory_id, province, quarter_start,
    'Q' || quarter(quarter_start) || ' ' || year(quarter_start) AS quarter_label,
    unemployment_rate, sector_employed, neet_thousands
FROM (${current_labour}) labour
FULL JOIN industry USING (territory_id, province, quarter_start)
FULL JOIN neet USING (territory_id, province, quarter_start)
JOIN provinces USING (territory_id, province)
WHERE year(quarter_start) BETWEEN 2020 AND 2022
