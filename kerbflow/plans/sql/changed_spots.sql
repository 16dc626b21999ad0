WITH spots AS (
  SELECT DISTINCT provider, timestamp, lat, lon
  FROM timed_sightings
  WHERE located AND timestamp IS NOT NULL
), poll_pairs AS (
  SELECT provider, timestamp AS earlier,
    lead(timestamp) OVER (PARTITION BY provider ORDER BY timestamp) AS later
  FROM (SELECT DISTINCT provider, timestamp FROM spots)
  QUALIFY later <= earlier + INTERVAL 900 SECOND
), sides AS (
  SELECT provider, earlier, 'start' AS role, earlier AS timestamp, later AS other FROM poll_pairs
  UNION ALL
  SELECT provider, earlier, 'end', later, earlier FROM poll_pairs
)
SELECT provider, earlier, role, timestamp, lat, lon
FROM sides JOIN spots USING (provider, timestamp)
ANTI JOIN (SELECT provider, timestamp AS other, lat, lon FROM spots)
  USING (provider, other, lat, lon)
