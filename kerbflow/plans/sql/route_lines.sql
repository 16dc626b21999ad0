SELECT provider, trip_id, count(*)::INT AS vertices,
  'LINESTRING (' || string_agg(lon || ' ' || lat, ', ' ORDER BY pos) || ')' AS wkt
FROM clean_bike_routes
GROUP BY ALL
