SELECT provider, trip_id,
  CASE WHEN route_m IS NULL THEN 'unrouted' WHEN route_m = 0 THEN 'zero_route' ELSE 'routed' END
    AS basis,
  if(basis = 'routed', route_m, straight_m) * 3.2808 AS distance,
  distance / nullif(duration_min, 0) / 88 AS speed_mph
FROM routed_trips
