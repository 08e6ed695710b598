SELECT
    territory_id, quarter_start,
    100 * youth.unemployment_rate AS youth_rate,
    overall.mean_rate AS overall_rate,
    youth_rate - overall_rate AS gap_pp
FROM (${youth_cohort_rollup}) youth
JOIN (${national_trend}) overall USING (territory_id, quarter_start)
