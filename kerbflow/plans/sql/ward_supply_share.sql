WITH counted AS (
  SELECT provider, timestamp::DATE AS date, ward, bike_id
  FROM zoned_observations
  QUALIFY seq = max(seq) OVER (PARTITION BY provider, bike_id, timestamp)
    AND available AND ward IS NOT NULL
), grid AS (
  SELECT provider, date, unnest((
    SELECT list(DISTINCT label) FROM layer_positions WHERE layer = 'wards' AND label IS NOT NULL
  )) AS ward
  FROM (SELECT DISTINCT provider, date FROM counted)
)
SELECT provider, date, ward, count(bike_id) AS vehicle_polls, count(DISTINCT bike_id) AS vehicles,
  count(bike_id) / sum(count(bike_id)) OVER (PARTITION BY provider, date) AS share
FROM grid LEFT JOIN counted USING (provider, date, ward)
GROUP BY provider, date, ward
