SELECT provider, trip_id, 'start' AS role, seq_start AS sighting_id, bike_id,
  timestamp_start AS timestamp, lat_start AS lat, lon_start AS lon
FROM numbered_moves
UNION ALL
SELECT provider, trip_id, 'end', seq_end, bike_id, timestamp_end, lat_end, lon_end
FROM numbered_moves
