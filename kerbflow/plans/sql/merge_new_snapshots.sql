WITH candidates AS (
  SELECT provider, bike_id, timestamp, lat, lon, battery, 'archive' AS origin, seq FROM observations
  UNION ALL
  SELECT provider, bike_id, timestamp, lat, lon, battery, 'feed', seq FROM feed_observations
)
SELECT * EXCLUDE seq FROM candidates
QUALIFY row_number() OVER (
  PARTITION BY provider, bike_id, timestamp ORDER BY origin = 'feed' DESC, seq DESC) = 1
