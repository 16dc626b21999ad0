-- let observations = feed_observations
SELECT provider, trip_id, field, bike_id, type,
  nullif(value_start, '') AS value_start, nullif(value_end, '') AS value_end
FROM provider_run
JOIN feed_field_census USING (provider)
LEFT JOIN extra_field_trips USING (provider, trip_id, field, bike_id)
WHERE field NOT IN (
  'bike_id', 'bikeId', 'lat', 'lon', 'is_reserved', 'isReserved', 'is_disabled', 'isDisabled',
  'vehicle_type', 'jump_vehicle_type', 'name', 'jump_ebike_battery_level')
