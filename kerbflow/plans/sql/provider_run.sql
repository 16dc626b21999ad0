-- let observations = feed_observations
SELECT c.* REPLACE (m.battery_end AS battery_end, m.battery_start AS battery_start)
FROM clean_trips c JOIN numbered_moves m USING (provider, trip_id)
