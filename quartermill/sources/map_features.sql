-- One row per feature of every map that is a JSON object with a features array.
SELECT
    file_id,
    feature_no::INTEGER AS feature_no,
    territory_id,
    json_extract_string(feature, '/properties/name') AS name,
    json_extract_string(feature, '/geometry/type') AS geometry_type,
    json_extract_string(feature, '/geometry') AS geometry
FROM (
    SELECT
        file_id, territory_id,
        unnest(features) AS feature, generate_subscripts(features, 1) AS feature_no
    FROM (
        SELECT *, CASE
            WHEN json_valid(file_text) THEN json_extract(file_text, '$$.features[*]')
        END AS features
        FROM boundary_files
    )
)
