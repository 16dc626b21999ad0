SELECT provider, trip_id, unnest(['json', 'gpx']) AS req_type,
  concat('http://127.0.0.1:8989/route?point=', lat_start, '%2C', lon_start,
    '&point=', lat_end, '%2C', lon_end,
    '&type=', req_type, '&instructions=false&vehicle=car') AS url
FROM typed_trips
