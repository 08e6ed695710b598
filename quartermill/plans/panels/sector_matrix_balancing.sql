-- Twenty scalings of the cells themselves, alternating between sectors and provinces.
WITH RECURSIVE scaled AS (
    SELECT
        territory_id, quarter_start, province, sector, cells.employed,
        totals.amount AS sector_target,
        labour.employed AS province_target,
        cells.employed AS balanced,
        0 AS scalings
    FROM (${reported_employment}) cells
    LEFT JOIN (${published_sector_totals}) totals USING (territory_id, quarter_start, sector)
    LEFT JOIN (${current_labour}) labour USING (territory_id, quarter_start, province)
    WHERE cells.employed > 0
    UNION ALL
    SELECT * REPLACE (
        balanced * CASE
            WHEN scalings % 2 = 0 AND sector_target > 0 THEN sector_target
                / sum(balanced) OVER (PARTITION BY territory_id, quarter_start, sector)
            WHEN scalings % 2 = 1 AND province_target > 0 THEN province_target
                / sum(balanced) OVER (PARTITION BY territory_id, quarter_start, province)
            ELSE 1
        END AS balanced,
        scalings + 1 AS scalings
    )
    FROM scaled
    WHERE scalings < 20
)
SELECT territory_id, quarter_start, province, sector, employed, balanced
FROM scaled
WHERE scalings = 20
