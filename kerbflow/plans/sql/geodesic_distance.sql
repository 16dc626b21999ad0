-- Vincenty's inverse formula, with one row per step of its iteration.
WITH RECURSIVE ends AS (
  SELECT provider, trip_id, 1 / 298.257223563::DOUBLE AS f,
    atan((1 - f) * tan(radians(lat_start))) AS u1, atan((1 - f) * tan(radians(lat_end))) AS u2,
    radians(lon_end - lon_start) AS gap
  FROM numbered_moves
  WHERE abs(lat_start) <= 90 AND abs(lat_end) <= 90
    AND abs(lon_start) <= 180 AND abs(lon_end) <= 180
), steps (provider, trip_id, f, u1, u2, gap, step, sigma, sin_alpha, cos_mid, c, lam) AS (
  SELECT *, 0, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE, gap FROM ends
  UNION ALL
  SELECT provider, trip_id, f, u1, u2, gap, step + 1,
    atan2(
      sqrt((cos(u2) * sin(lam)) ** 2 + (cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(lam)) ** 2),
      sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(lam)) AS arc,
    if(arc = 0, 0, cos(u1) * cos(u2) * sin(lam) / sin(arc)) AS azimuth,
    if(abs(azimuth) >= 1, 0, cos(arc) - 2 * sin(u1) * sin(u2) / (1 - azimuth ** 2)) AS mid,
    f / 16 * (1 - azimuth ** 2) * (4 + f * (1 + 3 * azimuth ** 2)) AS term,
    gap + (1 - term) * f * azimuth
      * (arc + term * sin(arc) * (mid + term * cos(arc) * (2 * mid ** 2 - 1)))
  FROM steps
  WHERE step < 12
), lengths AS (
  SELECT provider, trip_id, (1 - sin_alpha ** 2) * (1 / (1 - f) ** 2 - 1) AS u,
    u / 1024 * (256 + u * (-128 + u * (74 - 47 * u))) AS b,
    6378137 * (1 - f) * (1 + u / 16384 * (4096 + u * (-768 + u * (320 - 175 * u))))
      * (sigma - b * sin(sigma) * (cos_mid + b / 4 * (cos(sigma) * (2 * cos_mid ** 2 - 1)
        - b / 6 * cos_mid * (4 * sin(sigma) ** 2 - 3) * (4 * cos_mid ** 2 - 3)))) AS metres
  FROM steps
  WHERE step = 12
)
SELECT provider, trip_id, metres FROM numbered_moves LEFT JOIN lengths USING (provider, trip_id)
