SELECT provider, timestamp_end, neghbor_end AS neghbor, count(DISTINCT bike_id) AS vehicles,
  avg(lat_end) AS lat, avg(lon_end) AS lon, avg(duration_s) / 3600 AS mean_hours_away,
  count(DISTINCT neghbor_start) AS origins
FROM typed_trips
WHERE type IN ('long_trip', 'charge') AND neghbor_end IS NOT NULL
GROUP BY ALL
HAVING vehicles >= 2
