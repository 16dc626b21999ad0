SELECT provider, trip_id,
  6378137 * radians(lon_start) AS x_start,
  6378137 * ln(tan(pi() / 4 + radians(lat_start) / 2)) AS y_start,
  6378137 * radians(lon_end) AS x_end,
  6378137 * ln(tan(pi() / 4 + radians(lat_end) / 2)) AS y_end
FROM typed_trips
