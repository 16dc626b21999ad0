SELECT sighting_id, sighting_id AS seq, provider, bike_id, timestamp,
  CASE WHEN isfinite(lat) THEN lat END AS lat,
  CASE WHEN isfinite(lon) THEN lon END AS lon,
  battery,
  CASE WHEN regexp_full_match(rtrim(battery, '%'), '[0-9]+(\.[0-9]+)?')
    THEN rtrim(battery, '%')::DOUBLE END AS battery_pct,
  is_reserved IS DISTINCT FROM 1 AND is_disabled IS DISTINCT FROM 1 AS available,
  located,
  loaded_at BETWEEN timestamp AND timestamp + INTERVAL 1 HOUR AS on_time
FROM timed_sightings
WHERE bike_id IS NOT NULL AND timestamp IS NOT NULL
