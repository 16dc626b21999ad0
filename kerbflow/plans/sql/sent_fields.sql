WITH RECURSIVE members AS (
  SELECT file_path, pos, provider, timestamp, NULL::VARCHAR AS field, entry AS content
  FROM sent_entries
  UNION ALL
  SELECT file_path, pos, provider, timestamp,
    concat_ws('.', field, unnest(json_keys(content))), unnest(json_extract(content, '$.*'))
  FROM members
  WHERE json_type(content) = 'OBJECT'
)
SELECT *, json_type(content) AS kind, content ->> '$' AS text
FROM members
WHERE json_type(content) IS DISTINCT FROM 'OBJECT'
