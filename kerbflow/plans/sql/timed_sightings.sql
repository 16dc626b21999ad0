SELECT *, CASE
    WHEN last_updated BETWEEN 0 AND 99999999999 THEN epoch_ms(last_updated * 1000)
    WHEN last_updated BETWEEN 0 AND 253402300799999 THEN epoch_ms(last_updated)
  END AS timestamp,
  coalesce(abs(lat) <= 85 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0), false) AS located
FROM sightings
