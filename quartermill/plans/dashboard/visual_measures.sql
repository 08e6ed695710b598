-- Every report behind the dashboard, one row per column outside its key.
WITH stacked (name, key, row) AS (
    SELECT 'national_trend', ['quarter_start'], to_json(t)
    FROM (${national_trend}) t
    UNION ALL SELECT 'kpi_cards', [], to_json(t)
    FROM (${kpi_cards}) t
    UNION ALL SELECT 'industry_composition', ['sector'], to_json(t)
    FROM (${industry_composition}) t
    UNION ALL SELECT 'province_ranking', ['province'], to_json(t)
    FROM (${province_ranking}) t
    UNION ALL SELECT 'gdp_vs_unemployment', ['province'], to_json(t)
    FROM (${gdp_vs_unemployment}) t
    UNION ALL SELECT 'province_time_series', ['province', 'quarter_start'], to_json(t)
    FROM (${province_time_series}) t
    UNION ALL SELECT 'youth_gap', ['quarter_start'], to_json(t)
    FROM (${youth_gap}) t
    UNION ALL SELECT 'gender_gap', ['quarter_start'], to_json(t)
    FROM (${gender_gap}) t
    UNION ALL SELECT 'neet_levels', ['province'], to_json(t)
    FROM (${neet_levels}) t
    UNION ALL SELECT 'sector_trend', ['sector', 'quarter_start'], to_json(t)
    FROM (${sector_trend}) t
    UNION ALL SELECT 'sector_growth_ranking', ['sector'], to_json(t)
    FROM (${sector_growth_ranking}) t
    UNION ALL SELECT 'province_sector_matrix', ['province'], to_json(t)
    FROM (${province_sector_matrix}) t
    UNION ALL SELECT 'provincial_spread', ['quarter_start'], to_json(t)
    FROM (${provincial_spread}) t
    UNION ALL SELECT 'persistent_rate_bands', ['province'], to_json(t)
    FROM (${persistent_rate_bands}) t
    UNION ALL SELECT 'youth_gap_trend', [], to_json(t)
    FROM (${youth_gap_trend}) t
    UNION ALL SELECT 'gender_gap_in_contractions', ['phase'], to_json(t)
    FROM (${gender_gap_in_contractions}) t
    UNION ALL SELECT 'sector_growth_consistency', ['sector'], to_json(t)
    FROM (${sector_growth_consistency}) t
    UNION ALL SELECT 'previous_quarter', ['province', 'quarter_start'], to_json(t)
    FROM (${previous_quarter}) t
    UNION ALL SELECT 'same_period_last_year', ['sector', 'province', 'quarter_start'], to_json(t)
    FROM (${same_period_last_year}) t
    UNION ALL SELECT 'sector_change_since', ['sector', 'province'], to_json(t)
    FROM (${sector_change_since}) t
    UNION ALL SELECT 'fact_projections', ['province', 'date', 'scenario'], to_json(t)
    FROM (${fact_projections}) t
    UNION ALL SELECT 'fact_trend_summary', ['province'], to_json(t)
    FROM (${fact_trend_summary}) t
    UNION ALL SELECT 'worsening_outlook', ['province'], to_json(t)
    FROM (${worsening_outlook}) t
    UNION ALL SELECT 'trend_significance', ['province'], to_json(t)
    FROM (${trend_significance}) t
)
SELECT
    name AS visual, territory_id, row ->> 'province' AS province, row ->> 'sector' AS sector,
    row ->> list_intersect(key, ['quarter_start', 'date', 'phase'])[1] AS period,
    row ->> 'scenario' AS scenario, field AS measure, value, label
FROM (${stacked_cells})
