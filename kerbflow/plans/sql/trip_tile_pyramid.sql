WITH ends AS (
  SELECT provider, role, lat, lon, unnest(range(10, 19))::INT AS zoom
  FROM trip_endpoints JOIN typed_trips USING (provider, trip_id)
  WHERE type = 'trip'
)
SELECT provider, zoom, floor((lon + 180) / 360 * 2 ** zoom)::BIGINT AS tile_x,
  floor((1 - ln(tan(pi() / 4 + radians(lat) / 2)) / pi()) / 2 * 2 ** zoom)::BIGINT AS tile_y,
  count(*) FILTER (role = 'start') AS starts, count(*) FILTER (role = 'end') AS ends
FROM ends
GROUP BY ALL
