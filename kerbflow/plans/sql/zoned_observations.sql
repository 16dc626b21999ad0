SELECT * REPLACE (coalesce(inside, false) AS inside)
FROM observations LEFT JOIN position_zones USING (lat, lon)
