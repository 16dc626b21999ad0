WITH collections AS (
  SELECT layer, if(json_valid(geojson), geojson, NULL)::JSON AS document,
    json_extract(document, '$.features[*]') AS features
  FROM map_layers
), features AS (
  SELECT layer, generate_subscripts(features, 1) - 1 AS feature_no, unnest(features) AS feature
  FROM collections
  WHERE (document ->> 'type') = 'FeatureCollection'
), shapes AS (
  SELECT layer, feature_no,
    CASE layer
      WHEN 'neighborhoods' THEN feature ->> '$.properties.lname'
      WHEN 'wards' THEN feature ->> '$.properties.ward'
    END AS label,
    CASE feature ->> '$.geometry.type'
      WHEN 'Polygon' THEN [(feature -> '$.geometry.coordinates')::DOUBLE[][][]]
      WHEN 'MultiPolygon' THEN (feature -> '$.geometry.coordinates')::DOUBLE[][][][]
    END AS parts
  FROM features
), polygons AS (
  SELECT * EXCLUDE parts, generate_subscripts(parts, 1) - 1 AS polygon_no, unnest(parts) AS rings
  FROM shapes
), rings AS (
  SELECT * EXCLUDE rings, generate_subscripts(rings, 1) - 1 AS ring_no, unnest(rings) AS ring
  FROM polygons
)
SELECT layer, feature_no::INT AS feature_no, polygon_no::INT AS polygon_no, ring_no::INT AS ring_no,
  (generate_subscripts(ring, 1) - 1)::INT AS pos, label,
  unnest(ring)[1] AS lon, unnest(ring)[2] AS lat
FROM rings
