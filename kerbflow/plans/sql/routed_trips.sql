SELECT t.*, metres AS straight_m, r.distance AS route_m, time,
  if(route_m = 0, straight_m, route_m) * 3.2808 AS feet,
  feet / nullif(duration_min, 0) / 88 AS speed_mph
FROM typed_trips t
JOIN geodesic_distance USING (provider, trip_id)
LEFT JOIN (SELECT * FROM route_details WHERE vehicle = 'car') r
  USING (lat_start, lon_start, lat_end, lon_end)
