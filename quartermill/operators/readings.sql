-- One row per release, layout row and period column.
SELECT
    h.territory_id, h.release_id, l.sheet, l.row_no, h.col_no, p.province, l.category, l.metric,
    h.period_start AS date, c.trimmed, c.number, c.spaced_number
FROM (${header_cells}) h
JOIN sheet_layouts l ON l.sheet = h.sheet AND l.header_row = h.row_no
LEFT JOIN provinces p ON p.territory_id = h.territory_id AND p.province_no = l.province_no
LEFT JOIN (${parsed_cells}) c
    ON c.territory_id = h.territory_id AND c.release_id = h.release_id
    AND c.sheet = l.sheet AND c.row_no = l.row_no AND c.col_no = h.col_no
WHERE h.status = 'used' AND (l.province_no = 0 OR p.province IS NOT NULL)
