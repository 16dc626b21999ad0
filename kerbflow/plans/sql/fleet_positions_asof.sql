SELECT date, provider, bike_id, sighting_id, lat, lon, ward,
  epoch_ms(date::TIMESTAMP) - epoch_ms(timestamp) AS age_ms
FROM (SELECT *, timestamp::DATE + unnest([0, 1, 2, 3]) AS date FROM zoned_observations)
WHERE located AND age_ms >= 0 AND age_ms < 72 * 3600000
QUALIFY row_number() OVER (PARTITION BY date, provider, bike_id ORDER BY age_ms, seq DESC) = 1
