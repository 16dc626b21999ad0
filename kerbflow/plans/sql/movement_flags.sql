SELECT seq_end AS sighting_id, provider, bike_id,
  lead(moved, 1, false) OVER (PARTITION BY provider, bike_id ORDER BY timestamp_end, seq_end)
    AS is_start,
  moved AS is_end,
  CASE WHEN moved THEN 'end' WHEN is_start THEN 'start' END AS role
FROM observation_pairs
