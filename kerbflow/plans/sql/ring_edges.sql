SELECT layer, feature_no, polygon_no, ring_no, label, lon AS x1, lat AS y1,
  lead(lon) OVER ring AS x2, lead(lat) OVER ring AS y2
FROM layer_positions
WINDOW ring AS (PARTITION BY layer, feature_no, polygon_no, ring_no ORDER BY pos)
QUALIFY x2 IS NOT NULL
