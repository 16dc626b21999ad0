WITH passing AS (
  SELECT provider, 0 AS stage_no FROM sightings
  UNION ALL SELECT provider, 1 FROM observations
  UNION ALL SELECT provider, unnest([2, 3]) FROM trip_endpoints
  UNION ALL SELECT provider, 4 FROM numbered_moves
  UNION ALL SELECT provider, 5 FROM typed_trips
  UNION ALL SELECT provider, 6 FROM clean_trips
  UNION ALL SELECT provider, 7 FROM clean_bike_routes WHERE pos = 0
), stages AS (
  SELECT DISTINCT provider, unnest(range(1, 8))::INT AS stage_no,
    unnest(['observations', 'endpoints', 'zones', 'moves', 'fence', 'routes', 'lines']) AS stage
  FROM sightings
)
SELECT provider, s.stage_no, stage,
  count(*) FILTER (p.stage_no = s.stage_no - 1) AS rows_in,
  count(*) FILTER (p.stage_no = s.stage_no) AS rows_out
FROM stages s JOIN passing p USING (provider)
GROUP BY ALL
