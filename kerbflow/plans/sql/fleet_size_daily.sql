WITH sizes AS (
  SELECT provider, timestamp::DATE AS date, count(*) AS polls, avg(size) AS mean_size,
    max(size) AS peak_size, first(timestamp ORDER BY size DESC, timestamp) AS peak_at
  FROM poll_sizes
  GROUP BY ALL
), seen AS (
  SELECT provider, timestamp::DATE AS date, count(DISTINCT bike_id) AS vehicles
  FROM observations
  GROUP BY ALL
)
SELECT sizes.*, vehicles, coalesce(count, 0) AS trips, trips / vehicles AS trips_per_vehicle
FROM sizes JOIN seen USING (provider, date) LEFT JOIN daily_rides USING (provider, date)
