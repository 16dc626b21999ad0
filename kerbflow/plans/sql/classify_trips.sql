SELECT provider, trip_id, bike_id, duration_s, duration_min,
  pct_start / 100 AS battery_start, pct_end / 100 AS battery_end, type
FROM typed_trips
