SELECT provider, bike_id,
  count(*) FILTER (type = 'trip') AS trips_count,
  nullif(count(*) FILTER (type = 'charge'), 0) AS charges_count,
  min(timestamp_start) FILTER (type = 'trip') AS min_date,
  max(timestamp_start) FILTER (type = 'trip') AS max_date,
  (max_date::DATE - min_date::DATE)::INT AS date_diff
FROM typed_trips
GROUP BY provider, bike_id
HAVING trips_count > 0
