WITH ${merged_release},
stacked (name, key, row) AS (
    SELECT 'fact_labour_status', ['province', 'date'], to_json(t)
    FROM (${fact_labour_status}) t
    UNION ALL SELECT 'fact_youth_national', ['date'], to_json(t)
    FROM (${fact_youth_national}) t
    UNION ALL SELECT 'fact_industry_employment', ['sector', 'province', 'date'], to_json(t)
    FROM (${fact_industry_employment}) t
    UNION ALL SELECT 'fact_provincial_gdp', ['province', 'year'], to_json(t)
    FROM (${fact_provincial_gdp}) t
    UNION ALL SELECT 'fact_unemployment_gdp_annual', ['province', 'year'], to_json(t)
    FROM (${fact_unemployment_gdp_annual}) t
    UNION ALL SELECT 'fact_gender_unemployment', ['gender', 'date'], to_json(t)
    FROM (${fact_gender_unemployment}) t
    UNION ALL SELECT 'fact_neet_by_province', ['province', 'date'], to_json(t)
    FROM (${fact_neet_by_province}) t
    UNION ALL SELECT 'fact_national_sector_totals', ['sector', 'date'], to_json(t)
    FROM (${fact_national_sector_totals}) t
    UNION ALL SELECT 'fact_projections', ['province', 'date', 'scenario'], to_json(t)
    FROM (${release_projections}) t
    UNION ALL SELECT 'fact_trend_summary', ['province'], to_json(t)
    FROM (${release_trend_summary}) t
)
SELECT
    name AS table_name, territory_id, row ->> 'province' AS province,
    coalesce(row ->> 'sector', row ->> 'gender', row ->> 'scenario') AS category,
    coalesce(row ->> 'date', (row ->> 'year') || '-01-01')::DATE AS period_start,
    field AS column_name, value, label
FROM (${stacked_cells})
