WITH undirected AS (
  SELECT provider, trip_id, least([x1, y1], [x2, y2]) AS a, greatest([x1, y1], [x2, y2]) AS b
  FROM route_segments
)
SELECT a[1] AS lon_a, a[2] AS lat_a, b[1] AS lon_b, b[2] AS lat_b,
  count(DISTINCT (provider, trip_id)) AS trips, count(DISTINCT provider) AS providers
FROM undirected
WHERE a != b
GROUP BY ALL
