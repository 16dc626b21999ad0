SELECT provider, field, count(*) AS entries,
  count(*) FILTER (text IS NULL) AS nulls,
  count(*) FILTER (kind = 'VARCHAR') AS quoted,
  min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM sent_fields
GROUP BY ALL
