-- let observations = on_time_observations
SELECT provider, neghbor, date_trunc('hour', timestamp) AS hour,
  count(DISTINCT bike_id) AS vehicles, count(DISTINCT (bike_id, timestamp)) AS vehicle_polls
FROM zoned_observations
WHERE available AND neghbor IS NOT NULL
GROUP BY ALL
