SELECT * FROM route_responses
QUALIFY row_number() OVER (
  PARTITION BY lat_start, lon_start, lat_end, lon_end, vehicle, req_type
  ORDER BY fetched_at DESC, response_id DESC) = 1
