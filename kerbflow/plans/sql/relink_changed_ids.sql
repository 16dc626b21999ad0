WITH ids AS (
  SELECT provider, bike_id, regexp_full_match(bike_id, '\p{N}+') AS is_old,
    min(timestamp) AS first_seen, first([lat, lon] ORDER BY timestamp, seq) AS first_place,
    max(timestamp) AS last_seen, last([lat, lon] ORDER BY timestamp, seq) AS last_place
  FROM observations
  WHERE located
  GROUP BY ALL
)
SELECT o.provider, o.bike_id AS old_id, n.bike_id AS new_id,
  o.last_seen AS old_last_seen, n.first_seen AS new_first_seen
FROM ids o JOIN ids n ON o.provider = n.provider AND o.last_place = n.first_place
WHERE o.is_old AND NOT n.is_old
  AND n.first_seen > o.last_seen AND n.first_seen <= o.last_seen + INTERVAL 900 SECOND
QUALIFY count(*) OVER (PARTITION BY o.provider, old_id) = 1
  AND count(*) OVER (PARTITION BY o.provider, new_id) = 1
