WITH labour AS (${current_labour}),
checks AS (
    SELECT *, 'labour_force' AS rule, labour_force AS reported, employed + unemployed AS expected
    FROM labour
    UNION ALL
    SELECT *, 'working_age_population', working_age_population, labour_force + outside_labour_force
    FROM labour
    UNION ALL
    SELECT *, 'unemployment_rate', unemployment_rate, 100 * unemployed / labour_force
    FROM labour WHERE labour_force <> 0
    UNION ALL
    SELECT *, 'participation_rate', participation_rate, 100 * labour_force / working_age_population
    FROM labour WHERE working_age_population <> 0
    UNION ALL
    SELECT *, 'absorption_rate', absorption_rate, 100 * employed / working_age_population
    FROM labour WHERE working_age_population <> 0
)
SELECT report_id, rule, territory_id, province, quarter_start, reported, expected
FROM checks
WHERE round(abs(reported - expected), 6) > 0.5
