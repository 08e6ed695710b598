-- The best-known figures stand in for the typed reports.
WITH figures AS MATERIALIZED (
    SELECT * RENAME (period_start AS quarter_start, value AS number) FROM (${best_known_figures})
),
labour_reports AS (
    SELECT
        1 AS report_id, territory_id, province, quarter_start,
        max(number) FILTER (metric = 'working_age_population') AS working_age_population,
        ${block_metrics}
    FROM figures WHERE sheet = 'Table 2.3' AND province IS NOT NULL GROUP BY ALL
),
age_reports AS (
    SELECT
        territory_id, category AS age_group, quarter_start,
        max(number) FILTER (metric = 'population') AS population,
        ${block_metrics}
    FROM figures WHERE sheet = 'Table2.2' GROUP BY ALL
),
industry_reports AS (
    SELECT territory_id, category AS sector, province, quarter_start, number AS employed
    FROM figures WHERE sheet = 'Table3.2'
),
indicator_reports AS (
    SELECT
        territory_id, metric, if(sheet = 'Table7c', province, category) AS category, quarter_start,
        number AS amount
    FROM figures WHERE sheet IN ('Table 2', 'Table3.1', 'Table7c')
),
gdp_reports AS (
    SELECT
        territory_id, province, year(quarter_start)::INTEGER AS gdp_year, metric, number AS amount
    FROM figures WHERE sheet = 'Table 21'
),
province_aliases AS (SELECT territory_id, province AS alias_name, province FROM provinces LIMIT 0)
FROM (${visual_measures})
