WITH spans AS (
  SELECT *, unnest(generate_series(timestamp_start::DATE, timestamp_end::DATE, INTERVAL 1 DAY))
      AS midnight,
    CASE
      WHEN moved AND elapsed_ms <= 7200000 THEN 'moving'
      WHEN NOT moved AND elapsed_ms <= 1800000 THEN 'parked'
      ELSE 'away'
    END AS state
  FROM observation_pairs
), pieces AS (
  SELECT *, epoch_ms(least(timestamp_end, midnight + INTERVAL 1 DAY))
    - epoch_ms(greatest(timestamp_start, midnight)) AS ms
  FROM spans
  WHERE ms > 0
)
SELECT provider, bike_id, midnight::DATE AS date,
  sum(if(state = 'moving', ms, 0))::BIGINT AS moving_ms,
  sum(if(state = 'parked', ms, 0))::BIGINT AS parked_ms,
  sum(if(state = 'away', ms, 0))::BIGINT AS away_ms,
  moving_ms / nullif(moving_ms + parked_ms, 0) AS utilization
FROM pieces
GROUP BY provider, bike_id, midnight
