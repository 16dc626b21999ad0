WITH marked AS (
  SELECT *, (timestamp <= INTERVAL 2 HOUR
    + lag(timestamp) OVER (PARTITION BY provider, bike_id ORDER BY timestamp, seq)) IS NOT true
    AS appears
  FROM on_time_observations
), numbered AS (
  SELECT *, sum(appears::INT) OVER (ORDER BY provider, bike_id, timestamp, seq) AS spell_no
  FROM marked
)
SELECT provider, bike_id, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
  count(*) AS observations, count(*) FILTER (NOT available) AS unavailable
FROM numbered
GROUP BY spell_no, provider, bike_id
