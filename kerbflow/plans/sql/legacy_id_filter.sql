SELECT sighting_id, provider, bike_id, timestamp
FROM observations
WHERE NOT (provider = 'plimsy' AND regexp_full_match(bike_id, '\p{N}+'))
