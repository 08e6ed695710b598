WITH points AS (
    SELECT
        struct_pack(territory_id, sector, province) AS series, quarter_start AS date, employed AS y
    FROM (${reported_employment})
)
SELECT
    series.*,
    step,
    date,
    greatest(line, 0) AS projected,
    greatest(projected - margin, 0) AS projected_lower,
    projected + margin AS projected_upper
FROM (${forecast_steps})
