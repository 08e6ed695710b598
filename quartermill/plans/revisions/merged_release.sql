-- Stand-ins for two tables, in which each territory has one release that prints every period as
-- the newest release with that period does.
newest_columns AS MATERIALIZED (
    SELECT *, 1 + row_number() OVER (PARTITION BY territory_id, sheet, row_no) AS new_col
    FROM (
        SELECT * FROM (${header_cells})
        WHERE status = 'used'
        QUALIFY release_id = max(release_id) OVER (
            PARTITION BY territory_id, sheet, row_no, period_start
        )
    )
),
newest_cells AS MATERIALIZED (
    SELECT
        h.territory_id, 0::BIGINT AS release_id, h.sheet, c.row_no, new_col AS col_no, c.cell_text
    FROM newest_columns h
    JOIN (
        SELECT DISTINCT sheet, header_row, unnest([header_row, row_no]) AS row_no FROM sheet_layouts
    ) l ON l.sheet = h.sheet AND l.header_row = h.row_no
    JOIN sheet_cells c
        ON c.territory_id = h.territory_id AND c.release_id = h.release_id
        AND c.sheet = h.sheet AND c.row_no = l.row_no AND c.col_no = h.col_no
),
endless_layouts AS (SELECT * REPLACE (2147483647 AS last_col) FROM sheet_layouts),
sheet_cells AS (FROM newest_cells),
sheet_layouts AS (FROM endless_layouts)
