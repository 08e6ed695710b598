WITH span AS (
    SELECT min(quarter_start) AS first_quarter, max(quarter_start) AS last_quarter
    FROM (
        SELECT quarter_start FROM labour_reports
        UNION SELECT quarter_start FROM industry_reports
        UNION SELECT quarter_start FROM age_reports
        UNION SELECT quarter_start FROM indicator_reports
    )
)
SELECT
    date,
    ${calendar_columns},
    (year(date) * 10 + quarter(date))::INTEGER AS quarter_sort,
    date > last_quarter AS is_future
FROM (
    SELECT *, unnest(
        generate_series(first_quarter, last_quarter + INTERVAL 24 MONTH, INTERVAL 3 MONTH)
    )::DATE AS date
    FROM span
)
