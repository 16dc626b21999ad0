WITH legs AS (
  SELECT *, timestamp_start IS DISTINCT FROM
    lag(timestamp_end) OVER (PARTITION BY provider, bike_id ORDER BY trip_id) AS sets_off
  FROM typed_trips JOIN geodesic_distance USING (provider, trip_id)
  WHERE type IN ('trip', 'short_trip') AND metres >= 50
), numbered AS (
  SELECT *, sum(sets_off::INT) OVER (ORDER BY provider, trip_id) AS ride_no FROM legs
)
SELECT provider, min(trip_id) AS first_trip_id, bike_id, min(timestamp_start) AS timestamp_start,
  max(timestamp_end) AS timestamp_end, count(*) AS legs, sum(metres) AS metres
FROM numbered
GROUP BY ride_no, provider, bike_id
