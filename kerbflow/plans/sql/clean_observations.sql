SELECT sighting_id, provider, bike_id, timestamp, lat, lon, battery_pct, available, located
FROM observations
