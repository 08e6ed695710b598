WITH points AS (
    SELECT struct_pack(territory_id, release_id, province) AS series, date, unemployment_rate AS y
    FROM (${printed_labour})
)
SELECT * FROM (${scenario_forecasts})
