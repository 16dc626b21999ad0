WITH cycles AS (
  SELECT provider, trip_id, bike_id, timestamp_end AS began,
    lead(timestamp_start) OVER history AS ended, lead(trip_id) OVER history AS next_id,
    pct_end - lead(pct_start) OVER history AS points_used
  FROM typed_trips
  WHERE round(pct_end - pct_start, 9) > 10
  WINDOW history AS (PARTITION BY provider, bike_id ORDER BY trip_id)
  QUALIFY ended IS NOT NULL
)
SELECT c.provider, c.trip_id, c.bike_id, began, ended, count(t.trip_id) AS trips,
  coalesce(sum(feet), 0) / 5280 AS miles, points_used,
  CASE WHEN points_used > 0 THEN miles / points_used END AS miles_per_point
FROM cycles c LEFT JOIN routed_trips t
  ON (t.provider, t.bike_id) = (c.provider, c.bike_id)
  AND t.trip_id > c.trip_id AND t.trip_id < next_id
GROUP BY c.provider, c.trip_id, c.bike_id, began, ended, points_used
