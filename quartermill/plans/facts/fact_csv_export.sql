SELECT DISTINCT territory_id, sector, province, quarter_start AS date, employed
FROM industry_reports
