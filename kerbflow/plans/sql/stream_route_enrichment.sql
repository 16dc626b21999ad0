-- let observations = on_time_observations
WITH replies AS (
  SELECT * FROM route_responses JOIN first_paths USING (response_id) WHERE vehicle = 'car'
)
SELECT provider, bike_id, timestamp_start, response_id, distance, time
FROM numbered_moves m LEFT JOIN replies r
  ON r.lat_start = m.lat_start AND r.lon_start = m.lon_start
  AND r.lat_end = m.lat_end AND r.lon_end = m.lon_end
  AND fetched_at BETWEEN timestamp_end AND timestamp_end + INTERVAL 48 HOUR
QUALIFY row_number() OVER (PARTITION BY provider, trip_id ORDER BY fetched_at, response_id) = 1
