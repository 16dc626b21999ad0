WITH ends AS (
  SELECT provider, unnest([neghbor_start, neghbor_end]) AS neghbor,
    date_trunc('hour', unnest([timestamp_start, timestamp_end])) AS hour, unnest([-1, 1]) AS net
  FROM typed_trips
  WHERE type IN ('trip', 'short_trip')
)
SELECT provider, neghbor, hour,
  count(*) FILTER (net < 0) AS departures, count(*) FILTER (net > 0) AS arrivals,
  (sum(sum(net)) OVER (PARTITION BY provider, neghbor, hour::DATE ORDER BY hour))::BIGINT
    AS running_net
FROM ends
WHERE neghbor IS NOT NULL
GROUP BY provider, neghbor, hour
