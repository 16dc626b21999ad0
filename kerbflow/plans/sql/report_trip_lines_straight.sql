SELECT p.*, bike_id, type, duration, distance, speed_mph
FROM projected_trips p JOIN clean_trips USING (provider, trip_id)
