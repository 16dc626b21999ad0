SELECT provider, trip_id, pos, lon AS x1, lat AS y1,
  lead(lon) OVER line AS x2, lead(lat) OVER line AS y2
FROM clean_bike_routes
WINDOW line AS (PARTITION BY provider, trip_id ORDER BY pos)
QUALIFY x2 IS NOT NULL
