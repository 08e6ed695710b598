SELECT
    territory_id, province, year(quarter_start)::INTEGER AS year,
    count(*) AS quarters,
    avg(unemployment_rate) AS unemployment_rate,
    avg(absorption_rate) AS absorption_rate,
    avg(employed) AS employed,
    avg(labour_force) AS labour_force,
    avg(working_age_population) AS working_age_population
FROM (${current_labour})
GROUP BY ALL
