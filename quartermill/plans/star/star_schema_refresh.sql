WITH stored(table_name, date) AS (
    SELECT 'fact_labour_status', quarter_start FROM (${current_labour})
    UNION ALL SELECT 'fact_industry_employment', quarter_start
    FROM (SELECT DISTINCT * FROM industry_reports)
    UNION ALL SELECT 'fact_youth_national', quarter_start FROM (${youth_cohort_rollup})
    UNION ALL SELECT 'fact_gender_unemployment', quarter_start
    FROM (SELECT DISTINCT * FROM indicator_reports)
    WHERE metric = 'unemployment_rate' AND amount IS NOT NULL
    UNION ALL SELECT 'fact_neet_by_province', quarter_start FROM (${official_neet})
    UNION ALL SELECT 'fact_national_sector_totals', quarter_start FROM (${published_sector_totals})
    UNION ALL SELECT 'fact_projections', date FROM (${fact_projections})
    UNION ALL SELECT 'fact_trend_summary', NULL FROM (${fact_trend_summary})
    UNION ALL SELECT 'dim_date', date FROM (${dim_date})
    UNION ALL SELECT 'dim_province', NULL FROM (${dim_province})
),
expected AS (
    SELECT unnest([
        'fact_labour_status', 'fact_industry_employment', 'fact_youth_national',
        'fact_gender_unemployment', 'fact_neet_by_province', 'fact_national_sector_totals',
        'fact_projections', 'fact_trend_summary', 'dim_date', 'dim_province'
    ]) AS table_name
)
SELECT
    table_name,
    count(stored.table_name) AS row_count,
    min(date) AS first_quarter,
    max(date) AS last_quarter
FROM expected LEFT JOIN stored USING (table_name)
GROUP BY table_name
