-- The report with the highest id per province and quarter.
SELECT * FROM labour_reports
QUALIFY row_number() OVER (
    PARTITION BY territory_id, province, quarter_start ORDER BY report_id DESC
) = 1
