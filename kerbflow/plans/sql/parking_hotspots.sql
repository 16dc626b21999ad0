WITH RECURSIVE dense AS (
  SELECT floor(lon_end * 2000)::BIGINT AS cell_x, floor(lat_end * 2000)::BIGINT AS cell_y,
    count(*) AS ends
  FROM typed_trips
  WHERE type = 'trip'
  GROUP BY cell_x, cell_y
  QUALIFY ends >= 2 AND ends >= sum(count(*)) OVER () / 2000
), reach AS (
  SELECT *, cell_x AS x, cell_y AS y, ends AS ends_there FROM dense
  UNION
  SELECT r.cell_x, r.cell_y, r.ends, d.*
  FROM reach r JOIN dense d ON abs(d.cell_x - x) <= 1 AND abs(d.cell_y - y) <= 1
)
SELECT cell_x, cell_y, ends, min(x) AS hotspot_x, first(y ORDER BY x, y) AS hotspot_y,
  sum(ends_there)::BIGINT AS hotspot_ends
FROM reach
GROUP BY ALL
