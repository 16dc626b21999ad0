SELECT provider, bike_id, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
  last(lat ORDER BY timestamp, seq) AS lat, last(lon ORDER BY timestamp, seq) AS lon,
  last(available ORDER BY timestamp, seq) AS available,
  last(battery_pct ORDER BY timestamp, seq) FILTER (battery_pct IS NOT NULL) AS battery_pct
FROM observations
WHERE located
GROUP BY provider, bike_id
