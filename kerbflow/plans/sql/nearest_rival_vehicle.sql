-- Any sighting at the least distance would do. The job prefers a spot's first or last one in five
-- minutes of the clock, and then the smallest id.
WITH on_offer AS (
  SELECT *, timestamp IN (min(timestamp) OVER spot, max(timestamp) OVER spot) AS preferred
  FROM observations
  WHERE located AND available
  WINDOW spot AS (PARTITION BY provider, lat, lon, epoch_ms(timestamp) // 300000)
), candidates AS (
  SELECT t.provider, trip_id, sighting_id, preferred, 2 * 6371008.8 * asin(sqrt(
      sin(radians(lat - lat_start) / 2) ** 2
      + cos(radians(lat_start)) * cos(radians(lat)) * sin(radians(lon - lon_start) / 2) ** 2
    )) AS metres
  FROM typed_trips t JOIN on_offer o
    ON o.timestamp BETWEEN timestamp_start - INTERVAL 300 SECOND AND timestamp_start
  WHERE o.provider != t.provider AND metres <= 500
)
SELECT provider, trip_id, min(metres) AS rival_m,
  first(sighting_id ORDER BY metres, preferred DESC, sighting_id) AS rival_sighting_id
FROM typed_trips LEFT JOIN candidates USING (provider, trip_id)
WHERE type = 'trip'
GROUP BY ALL
