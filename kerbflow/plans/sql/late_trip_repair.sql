WITH pairs AS (
  SELECT provider, bike_id, lag(timestamp) OVER history AS timestamp_start, timestamp AS old_end,
    [lag(lat) OVER history, lag(lon) OVER history, lat, lon] AS ends
  FROM on_time_observations
  WINDOW history AS (PARTITION BY provider, bike_id ORDER BY timestamp, seq)
), stored AS (
  SELECT * FROM pairs
  WHERE old_end > timestamp_start AND coalesce(ends[1] != ends[3] OR ends[2] != ends[4], true)
)
SELECT provider, bike_id, timestamp_start,
  CASE WHEN old_end IS NULL THEN 'insert' WHEN timestamp_end IS NULL THEN 'delete' ELSE 'update' END
    AS change,
  old_end, timestamp_end AS new_end
FROM stored FULL JOIN numbered_moves USING (provider, bike_id, timestamp_start)
WHERE old_end IS DISTINCT FROM timestamp_end
  OR ends IS DISTINCT FROM [lat_start, lon_start, lat_end, lon_end]
