WITH rates AS (
    SELECT territory_id, province, avg(unemployment_rate) AS mean_rate
    FROM (${current_labour})
    GROUP BY ALL
),
boundaries AS (
    SELECT *, name AS province FROM (${map_features})
    QUALIFY row_number() OVER (
        PARTITION BY territory_id, name ORDER BY file_id DESC, feature_no
    ) = 1
)
SELECT territory_id, province, mean_rate, file_id, feature_no, geometry_type, geometry
FROM rates LEFT JOIN boundaries USING (territory_id, province)
