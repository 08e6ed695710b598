SELECT
    territory_id, release_id, sheet,
    count(*) AS readings,
    count(*) FILTER (kind = 'blank') AS blank_cells,
    count(*) FILTER (kind = 'suppressed') AS suppressed_cells,
    count(*) FILTER (kind = 'number') AS number_cells,
    count(*) FILTER (kind = 'spaced') AS spaced_cells,
    count(*) FILTER (kind = 'junk') AS junk_cells
FROM (
    SELECT
        *,
        CASE
            WHEN coalesce(trimmed, '') = '' THEN 'blank'
            WHEN trimmed IN ('-', '.') THEN 'suppressed'
            WHEN number IS NOT NULL THEN 'number'
            WHEN spaced_number IS NOT NULL THEN 'spaced'
            ELSE 'junk'
        END AS kind
    FROM (${readings})
)
GROUP BY ALL
