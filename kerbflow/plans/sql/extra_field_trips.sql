-- let observations = feed_observations
SELECT e.provider, trip_id, field, e.bike_id,
  max(text) FILTER (role = 'start') AS value_start,
  max(text) FILTER (role = 'end') AS value_end
FROM trip_endpoints e
JOIN observations o ON o.seq = e.sighting_id
JOIN sent_fields USING (file_path, pos)
WHERE text IS NOT NULL AND field NOT IN (
  'bike_id', 'bikeId', 'lat', 'lon', 'is_reserved', 'isReserved', 'is_disabled', 'isDisabled',
  'vehicle_type', 'jump_vehicle_type', 'name', 'jump_ebike_battery_level')
GROUP BY ALL
