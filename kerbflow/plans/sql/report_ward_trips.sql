SELECT provider, ward_start, ward_end, count(*) AS count,
  count(*) / sum(count(*)) OVER (PARTITION BY provider, ward_start) AS percent
FROM typed_trips
WHERE ward_start IS NOT NULL AND ward_end IS NOT NULL
GROUP BY provider, ward_start, ward_end
