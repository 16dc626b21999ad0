WITH polls AS (
  SELECT provider, timestamp,
    epoch_ms(timestamp) - epoch_ms(lag(timestamp) OVER in_turn) <= 900000 AS continues,
    lead(timestamp) OVER in_turn AS next_poll
  FROM (SELECT DISTINCT provider, timestamp FROM observations)
  WINDOW in_turn AS (PARTITION BY provider ORDER BY timestamp)
), supplied AS (
  SELECT DISTINCT provider, timestamp, neghbor, true AS stocked
  FROM zoned_observations WHERE available
), labels AS (
  SELECT DISTINCT label AS neghbor FROM layer_positions
  WHERE layer = 'neighborhoods' AND label IS NOT NULL
), runs AS (
  SELECT *,
    count(*) FILTER (stocked OR continues IS NOT true)
      OVER (PARTITION BY provider, neghbor ORDER BY timestamp) AS run
  FROM polls CROSS JOIN labels LEFT JOIN supplied USING (provider, timestamp, neghbor)
)
SELECT provider, neghbor, min(timestamp) AS first_poll, max(timestamp) AS last_poll,
  count(*) AS polls,
  if(epoch_ms(max(next_poll)) - epoch_ms(last_poll) BETWEEN 1 AND 900000, max(next_poll), NULL)
    AS restocked_at
FROM runs
WHERE stocked IS NULL
GROUP BY provider, neghbor, run
