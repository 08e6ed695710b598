-- Every header cell with its period and what the layout makes of it.
WITH labelled AS (
    SELECT
        c.*,
        s.axis,
        c.col_no BETWEEN s.first_col AND s.last_col AS in_range,
        CASE
            WHEN s.axis = 'year' AND c.number >= 1000 AND c.number < 10000
            THEN make_date(floor(c.number)::INTEGER, 1, 1)
            WHEN s.axis = 'quarter'
                AND regexp_matches(c.trimmed, '^(Jan-Mar|Apr-Jun|Jul-Sep|Oct-Dec) [1-9][0-9]{3}')
            THEN strptime(c.trimmed[1:3] || c.trimmed[8:12], '%b %Y')::DATE
        END AS period_start
    FROM (${parsed_cells}) c
    JOIN (SELECT DISTINCT sheet, header_row, axis, first_col, last_col FROM sheet_layouts) s
        ON s.sheet = c.sheet AND s.header_row = c.row_no
    WHERE c.col_no >= 2
)
SELECT
    territory_id, release_id, sheet, row_no, col_no, cell_text, period_start,
    CASE
        WHEN period_start IS NULL THEN 'unparsed'
        WHEN NOT in_range THEN 'out_of_range'
        WHEN axis = 'quarter' AND row_number() OVER (
            PARTITION BY territory_id, release_id, sheet, period_start, in_range
            ORDER BY col_no DESC
        ) > 1 THEN 'repeated'
        ELSE 'used'
    END AS status
FROM labelled
