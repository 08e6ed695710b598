SELECT territory_id, province, quarter_start, * EXCLUDE (territory_id, province, quarter_start)
FROM (${current_labour})
