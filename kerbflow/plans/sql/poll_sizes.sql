SELECT provider, timestamp, count(DISTINCT bike_id) AS size FROM observations GROUP BY ALL
