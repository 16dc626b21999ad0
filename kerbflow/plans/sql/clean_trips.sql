SELECT provider, trip_id, pct_end / 100 AS battery_end, pct_start / 100 AS battery_start,
  lat_end, lat_start, lon_end, lon_start, timestamp_end, timestamp_start,
  neghbor_end, neghbor_start, ward_end, ward_start, bike_id, type,
  (elapsed_ms // 86400000) || ' days '
    || replace(strftime(epoch_ms(elapsed_ms), '%H:%M:%S.%f'), '.000000', '') AS duration,
  duration_min, feet AS distance, time, speed_mph
FROM routed_trips
