WITH marked AS (
  SELECT *, lag(timestamp) OVER history AS earlier, lead(timestamp) OVER history AS later,
    sum(inside::INT) OVER history AS times_inside
  FROM zoned_observations
  WHERE located
  WINDOW history AS (PARTITION BY provider, bike_id ORDER BY timestamp, seq)
)
SELECT first(seq ORDER BY timestamp, seq) AS first_sighting_id, provider, bike_id,
  first(earlier ORDER BY timestamp, seq) AS last_inside, min(timestamp) AS first_outside,
  last(later ORDER BY timestamp, seq) AS returned_at, count(*) AS observations
FROM marked
WHERE NOT inside
GROUP BY provider, bike_id, times_inside
