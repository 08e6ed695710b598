WITH written AS (
    SELECT territory_id, release_id, 'fact_labour_status' AS table_name
    FROM (${fact_labour_status})
    UNION ALL SELECT territory_id, release_id, 'fact_youth_national'
    FROM (${fact_youth_national})
    UNION ALL SELECT territory_id, release_id, 'fact_industry_employment'
    FROM (${fact_industry_employment})
    UNION ALL SELECT territory_id, release_id, 'fact_provincial_gdp'
    FROM (${fact_provincial_gdp})
    UNION ALL SELECT territory_id, release_id, 'fact_unemployment_gdp_annual'
    FROM (${fact_unemployment_gdp_annual})
    UNION ALL SELECT territory_id, release_id, 'fact_gender_unemployment'
    FROM (${fact_gender_unemployment})
    UNION ALL SELECT territory_id, release_id, 'fact_neet_by_province'
    FROM (${fact_neet_by_province})
    UNION ALL SELECT territory_id, release_id, 'fact_national_sector_totals'
    FROM (${fact_national_sector_totals})
    UNION ALL SELECT territory_id, release_id, 'fact_projections'
    FROM (${release_projections})
    UNION ALL SELECT territory_id, release_id, 'fact_trend_summary'
    FROM (${release_trend_summary})
),
expected AS (
    SELECT *, unnest([
        'fact_labour_status', 'fact_youth_national', 'fact_industry_employment',
        'fact_provincial_gdp', 'fact_unemployment_gdp_annual', 'fact_gender_unemployment',
        'fact_neet_by_province', 'fact_national_sector_totals', 'fact_projections',
        'fact_trend_summary'
    ]) AS table_name
    FROM (SELECT DISTINCT territory_id, release_id FROM sheet_cells)
)
SELECT territory_id, release_id, table_name, count(written.table_name) AS row_count
FROM expected LEFT JOIN written USING (territory_id, release_id, table_name)
GROUP BY ALL
