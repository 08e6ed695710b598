SELECT
    *,
    ${calendar_columns},
    unemployment_rate - lag(unemployment_rate, 1) OVER series AS unemployment_rate_qoq,
    unemployment_rate - lag(unemployment_rate, 4) OVER series AS unemployment_rate_yoy
FROM (${printed_labour})
WINDOW series AS (PARTITION BY territory_id, release_id, province ORDER BY date)
