WITH sheets AS (
    SELECT DISTINCT territory_id, release_id, sheet
    FROM sheet_cells
    WHERE sheet IN ('Table3.2', 'Table7c', 'Table 21')
),
checked AS (
    SELECT s.*, l.row_no, coalesce(a.province, c.trimmed) IS DISTINCT FROM p.province AS is_wrong
    FROM sheets s
    JOIN sheet_layouts l ON l.sheet = s.sheet
    JOIN provinces p ON p.territory_id = s.territory_id AND p.province_no = l.province_no
    LEFT JOIN (${parsed_cells}) c
        ON c.territory_id = s.territory_id AND c.release_id = s.release_id
        AND c.sheet = s.sheet AND c.row_no = l.row_no AND c.col_no = 1
    LEFT JOIN province_aliases a ON a.territory_id = s.territory_id AND a.alias_name = c.trimmed
)
SELECT
    territory_id, release_id, sheet,
    count(row_no) AS rows_checked,
    count(*) FILTER (is_wrong) AS rows_wrong,
    min(row_no) FILTER (is_wrong) AS first_wrong_row
FROM sheets LEFT JOIN checked USING (territory_id, release_id, sheet)
GROUP BY ALL
