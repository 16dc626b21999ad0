WITH facts AS (
  SELECT *, isodow(timestamp_start)::INT AS weekday, hour(timestamp_start)::INT AS hour,
    [provider, bike_id] AS vehicle
  FROM clean_trips
)
SELECT provider, type, weekday, hour, count(*) AS trips, count(DISTINCT vehicle) AS vehicles,
  avg(duration_min) AS mean_minutes, sum(distance) / 5280 AS miles, median(speed_mph) AS median_mph
FROM facts
GROUP BY CUBE (provider, type, weekday, hour)
HAVING count(*) > 0
