WITH cells AS (SELECT * FROM (${parsed_cells}) WHERE sheet IN ('Table3.2', 'Table7c')),
labelled AS (
    SELECT
        c.territory_id, c.release_id, c.sheet, c.row_no AS source_row,
        coalesce(a.province, c.trimmed) AS province,
        CASE c.sheet WHEN 'Table7c' THEN 'All' ELSE (
            SELECT arg_max(h.trimmed, h.row_no) FROM cells h
            WHERE h.territory_id = c.territory_id AND h.release_id = c.release_id
                AND h.sheet = c.sheet AND h.col_no = 1 AND h.row_no < c.row_no
                AND h.trimmed IN (SELECT category FROM sheet_layouts WHERE sheet = 'Table3.2')
        ) END AS category
    FROM cells c
    LEFT JOIN province_aliases a ON a.territory_id = c.territory_id AND a.alias_name = c.trimmed
    WHERE c.col_no = 1
),
sourced AS (
    SELECT r.*, source_row
    FROM (${readings}) r
    LEFT JOIN labelled USING (territory_id, release_id, sheet, province, category)
    WHERE sheet IN ('Table3.2', 'Table7c')
    QUALIFY row_number() OVER (
        PARTITION BY territory_id, release_id, sheet, row_no, col_no
        ORDER BY abs(source_row - row_no), source_row
    ) = 1
)
SELECT
    s.territory_id, s.release_id, s.sheet, s.category, s.province, s.date, s.source_row,
    s.source_row - s.row_no AS row_shift,
    CASE s.sheet WHEN 'Table7c' THEN c.spaced_number ELSE c.number END AS value
FROM sourced s
LEFT JOIN cells c
    ON c.territory_id = s.territory_id AND c.release_id = s.release_id AND c.sheet = s.sheet
    AND c.row_no = s.source_row AND c.col_no = s.col_no
