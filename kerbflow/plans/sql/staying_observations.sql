WITH marked AS (
  SELECT *, (lag([lat, lon]) OVER history = [lat, lon]
    AND timestamp <= lag(timestamp) OVER history + INTERVAL 1800 SECOND) IS NOT true AS arrives
  FROM zoned_observations
  WHERE located
  WINDOW history AS (PARTITION BY provider, bike_id ORDER BY timestamp, seq)
)
SELECT *, sum(arrives::INT) OVER (ORDER BY provider, bike_id, timestamp, seq) AS stay_no FROM marked
