SELECT
    territory_id, release_id, sheet, row_no, col_no, province, category, metric,
    date AS period_start, number AS value
FROM (${readings})
