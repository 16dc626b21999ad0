SELECT provider, trip_id, pos, lon, lat
FROM typed_trips
JOIN current_replies USING (lat_start, lon_start, lat_end, lon_end)
JOIN route_points USING (response_id)
WHERE vehicle = 'car'
QUALIFY count(*) OVER (PARTITION BY provider, trip_id) >= 2
