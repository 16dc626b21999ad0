WITH placed AS (
  SELECT provider, trip_id, bike_id, duration_min, distance, level,
    (date_trunc(unit, timestamp_start)::DATE, floor(lon_start * n)::BIGINT,
      floor(lat_start * n)::BIGINT, floor(lon_end * n)::BIGINT, floor(lat_end * n)::BIGINT) AS place
  FROM clean_trips,
    (VALUES (1, 'day', 100), (2, 'week', 100), (3, 'week', 50), (4, 'month', 50)) v (level, unit, n)
  WHERE type = 'trip'
), upto_1 AS (
  FROM placed WHERE level = 1
  QUALIFY count(DISTINCT (provider, bike_id)) OVER (PARTITION BY place) >= 5
), upto_2 AS (
  FROM upto_1 UNION ALL
  FROM placed ANTI JOIN upto_1 USING (provider, trip_id) WHERE level = 2
  QUALIFY count(DISTINCT (provider, bike_id)) OVER (PARTITION BY place) >= 5
), upto_3 AS (
  FROM upto_2 UNION ALL
  FROM placed ANTI JOIN upto_2 USING (provider, trip_id) WHERE level = 3
  QUALIFY count(DISTINCT (provider, bike_id)) OVER (PARTITION BY place) >= 5
), upto_4 AS (
  FROM upto_3 UNION ALL
  FROM placed ANTI JOIN upto_3 USING (provider, trip_id) WHERE level = 4
  QUALIFY count(DISTINCT (provider, bike_id)) OVER (PARTITION BY place) >= 5
)
SELECT level, place[1] AS period, place[2] AS x_start, place[3] AS y_start, place[4] AS x_end,
  place[5] AS y_end, count(*) AS trips, avg(duration_min) AS mean_minutes,
  avg(distance) AS mean_distance
FROM upto_4
GROUP BY ALL
UNION ALL BY NAME
SELECT 0 AS level, count(*) AS trips
FROM placed ANTI JOIN upto_4 USING (provider, trip_id)
WHERE level = 1
HAVING count(*) > 0
