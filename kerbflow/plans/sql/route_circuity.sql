SELECT neghbor_start, neghbor_end, count(*) AS trips, sum(route_m) / sum(straight_m) AS circuity,
  median(route_m / straight_m) AS median_ratio
FROM routed_trips
WHERE type = 'trip' AND neghbor_start IS NOT NULL AND neghbor_end IS NOT NULL
  AND route_m > 0 AND straight_m >= 200
GROUP BY ALL
