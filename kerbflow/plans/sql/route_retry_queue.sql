WITH needed AS (
  SELECT lat_start, lon_start, lat_end, lon_end, req_type, count(*) AS trips
  FROM (SELECT *, unnest(['json', 'gpx']) AS req_type FROM typed_trips)
  GROUP BY ALL
), tried AS (
  SELECT lat_start, lon_start, lat_end, lon_end, req_type, count(DISTINCT response_id) AS replies,
    bool_or(response_id IN (
      SELECT response_id FROM route_details WHERE distance IS NOT NULL
      UNION SELECT response_id FROM route_points)) AS served
  FROM route_responses
  WHERE vehicle = 'car'
  GROUP BY lat_start, lon_start, lat_end, lon_end, req_type
)
SELECT needed.*, coalesce(replies, 0) AS attempts, if(attempts = 0, 'missing', 'failed') AS reason
FROM needed LEFT JOIN tried USING (lat_start, lon_start, lat_end, lon_end, req_type)
WHERE served IS NOT true
