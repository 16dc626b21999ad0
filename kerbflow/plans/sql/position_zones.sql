-- Every observed position is tested against every edge at its latitude.
WITH rings AS (
  SELECT lat, lon, layer, feature_no, label, polygon_no, ring_no,
    bool_or((x2 - x1) * (lat - y1) = (y2 - y1) * (lon - x1)
      AND lon BETWEEN least(x1, x2) AND greatest(x1, x2)) AS on_edge,
    count(*) FILTER ((y1 > lat) != (y2 > lat)
      AND lon < x1 + (lat - y1) * (x2 - x1) / (y2 - y1)) % 2 = 1 AS encloses
  FROM (SELECT DISTINCT lat, lon FROM observations)
  JOIN ring_edges ON lat BETWEEN least(y1, y2) AND greatest(y1, y2)
  GROUP BY ALL
), polygons AS (
  SELECT lat, lon, layer, feature_no, label, polygon_no
  FROM rings
  GROUP BY ALL
  HAVING min(ring_no) = 0 AND bool_and(NOT on_edge AND encloses = (ring_no = 0))
)
SELECT lat, lon,
  bool_or(layer = 'fence' AND feature_no = 0) AS inside,
  first(label ORDER BY feature_no) FILTER (layer = 'neighborhoods') AS neghbor,
  first(label ORDER BY feature_no) FILTER (layer = 'wards') AS ward
FROM polygons
GROUP BY ALL
