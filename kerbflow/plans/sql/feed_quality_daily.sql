WITH marked AS (
  SELECT *, bike_id IS NOT NULL AS named,
    count(DISTINCT if(located, [lat, lon], NULL)) OVER (PARTITION BY provider, bike_id, timestamp)
      AS places
  FROM timed_sightings
  WHERE timestamp IS NOT NULL
)
SELECT provider, timestamp::DATE AS date, count(*) AS sightings,
  count(*) FILTER (NOT named) AS null_ids,
  count(*) FILTER (named AND NOT located) AS unlocated,
  count(bike_id) - count(DISTINCT (bike_id, timestamp)) FILTER (named) AS repeats,
  count(DISTINCT (bike_id, timestamp)) FILTER (named AND places > 1) AS conflicts,
  count(*) FILTER (named AND loaded_at > timestamp + INTERVAL 1 HOUR) AS late
FROM marked
GROUP BY ALL
