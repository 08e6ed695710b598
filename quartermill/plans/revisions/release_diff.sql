WITH figures AS (
    SELECT territory_id, release_id, sheet, row_no, date, number
    FROM (${readings})
    WHERE number IS NOT NULL AND sheet IN (SELECT sheet FROM sheet_layouts WHERE axis = 'quarter')
),
pairs AS (
    SELECT *, lag(release_id) OVER (PARTITION BY territory_id ORDER BY release_id) AS previous
    FROM (SELECT DISTINCT territory_id, release_id FROM sheet_cells)
    QUALIFY previous IS NOT NULL
),
older AS (
    SELECT p.*, sheet, row_no, date, number AS old_value
    FROM pairs p JOIN figures f ON f.territory_id = p.territory_id AND f.release_id = p.previous
),
newer AS (
    SELECT p.*, sheet, row_no, date, number AS new_value
    FROM pairs p JOIN figures f ON f.territory_id = p.territory_id AND f.release_id = p.release_id
)
SELECT
    territory_id, release_id, sheet, row_no, date, previous AS previous_release_id,
    CASE
        WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed' ELSE 'revised'
    END AS change,
    old_value, new_value
FROM older FULL JOIN newer USING (territory_id, release_id, previous, sheet, row_no, date)
WHERE old_value IS DISTINCT FROM new_value
