SELECT response_id, lat_start, lon_start, lat_end, lon_end, vehicle, distance, time
FROM current_replies LEFT JOIN first_paths USING (response_id)
WHERE req_type = 'json'
