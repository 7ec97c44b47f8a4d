-- The polygons and multipolygons of all readable GeoJSON files.
WITH files AS (
    SELECT file_id, json_extract(if(json_valid(payload), payload, NULL), '$.features[*]') AS listed
    FROM boundary_files
), features AS (
    SELECT file_id, unnest(listed) AS feature, generate_subscripts(listed, 1) AS place FROM files
)
SELECT
    place,
    json_extract(feature, '$.properties') AS properties,
    file_id,
    json_extract_string(feature, '$.geometry.type') AS geometry_type,
    CASE geometry_type
        WHEN 'Polygon' THEN len(json_extract(feature, '$.geometry.coordinates[*][*]'))
        ELSE len(json_extract(feature, '$.geometry.coordinates[*][*][*]')) END AS n_points,
    json_extract_string(feature, '$.geometry') AS geometry
FROM features
WHERE geometry_type IN ('Polygon', 'MultiPolygon')
