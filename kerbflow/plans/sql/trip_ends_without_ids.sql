-- let observations = changed_spots
SELECT provider, timestamp, role, lat, lon, neghbor, ward
FROM changed_spots s LEFT JOIN position_zones USING (lat, lon)
WHERE NOT EXISTS (
  FROM changed_spots o
  WHERE o.provider = s.provider AND o.earlier = s.earlier AND o.role != s.role
    AND 2 * 6371008.8 * asin(sqrt(
      sin(radians(o.lat - s.lat) / 2) ** 2
      + cos(radians(s.lat)) * cos(radians(o.lat)) * sin(radians(o.lon - s.lon) / 2) ** 2)) <= 20
)
