WITH paths AS (
  SELECT DISTINCT response_id, json_extract(if(json_valid(body), body, NULL), '$.paths[0]') AS path
  FROM route_responses
  WHERE req_type = 'json'
)
SELECT response_id, (path ->> 'distance')::DOUBLE AS distance, (path ->> 'time')::BIGINT AS time
FROM paths
WHERE json_type(path, '$.distance') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
  AND json_type(path, '$.time') IN ('BIGINT', 'UBIGINT')
