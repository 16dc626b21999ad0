WITH documents AS (
  SELECT file_path, provider,
    string_split(file_path, '/')[2] = if(contains(folder, 'scooter'), 'scooters', 'bikes')
      AND len(string_split(file_path, '/')) = 3
      AND ends_with(file_path, '.json')
      AND provider IS NOT NULL AS in_place,
    CASE WHEN json_valid(body) THEN body::JSON END AS document
  FROM feed_files LEFT JOIN providers ON folder = split_part(file_path, '/', 1)
), epochs AS (
  SELECT *,
    if((document ->> 'last_updated') IS NULL, document -> 'lastUpdated', document -> 'last_updated')
      AS sent,
    CASE WHEN json_type(sent) IN ('BIGINT', 'UBIGINT') THEN sent::HUGEINT END AS number,
    if(number >= 100000000000, number, number * 1000) AS millis
  FROM documents
)
SELECT file_path, provider,
  CASE
    WHEN in_place IS NOT true THEN 'ignored'
    WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
    WHEN (millis BETWEEN 0 AND 253402300799999) IS NOT true THEN 'no_epoch'
    WHEN json_type(document, '$.data.bikes') = 'ARRAY'
      AND list_has_all(['OBJECT'], json_type(document, '$.data.bikes[*]')) THEN 'ok'
    ELSE 'no_bikes'
  END AS status,
  CASE WHEN status = 'ok' THEN epoch_ms(millis::BIGINT) END AS timestamp,
  CASE WHEN status = 'ok' THEN json_array_length(document, '$.data.bikes')::INT END AS entries
FROM epochs
