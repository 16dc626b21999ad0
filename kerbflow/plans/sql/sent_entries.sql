WITH lists AS (
  SELECT file_path, provider, timestamp,
    json_extract(if(status = 'ok', body, NULL), '$.data.bikes[*]') AS bikes
  FROM validate_snapshots JOIN feed_files USING (file_path)
)
SELECT file_path, (generate_subscripts(bikes, 1) - 1)::INT AS pos, provider, timestamp,
  unnest(bikes) AS entry
FROM lists
