-- A segment touches the grounds if the stretches of it within their two spans overlap.
WITH clipped AS (
  SELECT *,
    x1 BETWEEN -38.592 AND -38.578 AS in_x, y1 BETWEEN 44.360 AND 44.370 AS in_y,
    x2 BETWEEN -38.592 AND -38.578 AND y2 BETWEEN 44.360 AND 44.370 AS ends_there,
    if(x1 = x2, if(in_x, [0, 1], [2, 2]),
      list_sort([(-38.592 - x1) / (x2 - x1), (-38.578 - x1) / (x2 - x1)])) AS tx,
    if(y1 = y2, if(in_y, [0, 1], [2, 2]),
      list_sort([(44.360 - y1) / (y2 - y1), (44.370 - y1) / (y2 - y1)])) AS ty
  FROM route_segments
)
SELECT provider, trip_id, timestamp_start,
  if(first(in_x AND in_y ORDER BY pos),
    if(last(ends_there ORDER BY pos), 'within', 'from'),
    if(last(ends_there ORDER BY pos), 'to', 'through')) AS relation,
  (count(*) + 1)::INT AS vertices
FROM clipped JOIN typed_trips USING (provider, trip_id)
WHERE type != 'long_trip' AND timestamp_start < '2023-04-23' AND timestamp_end >= '2023-04-22 14:00'
GROUP BY provider, trip_id, timestamp_start
HAVING bool_or(greatest(tx[1], ty[1], 0) <= least(tx[2], ty[2], 1))
