WITH ends AS (
  SELECT provider, trip_id, unnest(['car', 'bike', 'foot']) AS profile, role, lat, lon
  FROM trip_endpoints JOIN typed_trips USING (provider, trip_id)
), corners AS (
  SELECT *
  FROM (SELECT DISTINCT profile, unnest([src, dst]) AS node_id FROM usable_edges)
  JOIN road_nodes USING (node_id)
), candidates AS (
  SELECT provider, trip_id, e.profile, role, node_id, 2 * 6371008.8 * asin(sqrt(
      sin(radians(c.lat - e.lat) / 2) ** 2
      + cos(radians(e.lat)) * cos(radians(c.lat)) * sin(radians(c.lon - e.lon) / 2) ** 2
    )) AS metres
  FROM ends e JOIN corners c
    ON c.profile = e.profile AND c.lat BETWEEN e.lat - 0.005 AND e.lat + 0.005
  WHERE metres <= 500
)
SELECT provider, trip_id, profile, role,
  first(node_id ORDER BY metres, node_id) AS node_id, min(metres) AS snap_m
FROM ends LEFT JOIN candidates USING (provider, trip_id, profile, role)
GROUP BY ALL
