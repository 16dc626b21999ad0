SELECT provider, trip_id, bike_id, timestamp_start, timestamp_end,
  lat_start, lon_start, lat_end, lon_end, battery_start, battery_end
FROM numbered_moves
