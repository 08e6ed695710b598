WITH effective AS (
    SELECT DISTINCT * FROM labour_reports r
    WHERE NOT EXISTS (
        SELECT 1 FROM labour_reports higher
        WHERE higher.territory_id = r.territory_id AND higher.province = r.province
            AND higher.quarter_start = r.quarter_start
            AND higher.report_id > r.report_id AND higher.received_at <= r.received_at
    )
)
SELECT
    report_id, territory_id, province, quarter_start,
    received_at AS valid_from,
    lead(received_at) OVER figure AS valid_to,
    valid_to IS NULL AS is_current,
    unemployment_rate,
    unemployment_rate - lag(unemployment_rate) OVER figure AS rate_revision
FROM effective
WINDOW figure AS (PARTITION BY territory_id, province, quarter_start ORDER BY received_at)
