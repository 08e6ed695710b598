SELECT
    territory_id, province, date, release_id,
    count(*) OVER figure AS release_count,
    * EXCLUDE (territory_id, province, date, release_id)
FROM (${printed_labour})
WINDOW figure AS (PARTITION BY territory_id, province, date)
QUALIFY release_id = max(release_id) OVER figure
