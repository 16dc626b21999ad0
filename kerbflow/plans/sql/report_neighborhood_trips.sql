SELECT provider, neghbor_start, neghbor_end, count(*) AS count,
  count(*) / sum(count(*)) OVER (PARTITION BY provider, neghbor_start) AS percent
FROM typed_trips
WHERE neghbor_start IS NOT NULL AND neghbor_end IS NOT NULL
GROUP BY provider, neghbor_start, neghbor_end
