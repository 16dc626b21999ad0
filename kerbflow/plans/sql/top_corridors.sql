WITH corridors AS (
  SELECT provider, date_trunc('week', timestamp_start)::DATE AS week,
    floor(lon_start * 200)::BIGINT AS x_start, floor(lat_start * 200)::BIGINT AS y_start,
    floor(lon_end * 200)::BIGINT AS x_end, floor(lat_end * 200)::BIGINT AS y_end, count(*) AS trips
  FROM typed_trips
  WHERE type = 'trip' AND (x_start != x_end OR y_start != y_end)
  GROUP BY ALL
)
SELECT provider, week,
  (row_number() OVER (
    PARTITION BY provider, week ORDER BY trips DESC, x_start, y_start, x_end, y_end))::INT AS rank,
  x_start, y_start, x_end, y_end, trips
FROM corridors
QUALIFY rank <= 10
