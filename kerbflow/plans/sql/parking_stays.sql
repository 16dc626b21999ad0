SELECT first(seq ORDER BY timestamp, seq) AS first_sighting_id, provider, bike_id, lat, lon,
  min(timestamp) AS first_seen, max(timestamp) AS last_seen,
  epoch_ms(last_seen) - epoch_ms(first_seen) AS dwell_ms, count(*) AS observations, neghbor
FROM staying_observations
GROUP BY stay_no, provider, bike_id, lat, lon, neghbor
