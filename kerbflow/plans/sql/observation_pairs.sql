SELECT provider, bike_id,
  lag(seq) OVER history AS seq_start, seq AS seq_end,
  lag(timestamp) OVER history AS timestamp_start, timestamp AS timestamp_end,
  lag(lat) OVER history AS lat_start, lag(lon) OVER history AS lon_start,
  lat AS lat_end, lon AS lon_end,
  lag(battery) OVER history AS battery_start, battery AS battery_end,
  lag(battery_pct) OVER history AS pct_start, battery_pct AS pct_end,
  epoch_ms(timestamp_end) - epoch_ms(timestamp_start) AS elapsed_ms,
  coalesce(elapsed_ms > 0, false)
    AND coalesce(lat_start != lat_end OR lon_start != lon_end, true) AS moved
FROM observations
WINDOW history AS (PARTITION BY provider, bike_id ORDER BY timestamp, seq)
