SELECT *, elapsed_ms / 1000 AS duration_s,
  round_even(elapsed_ms / 60000, 0)::BIGINT AS duration_min,
  CASE
    WHEN duration_s > 7200 THEN 'long_trip'
    WHEN duration_s < 600 THEN 'short_trip'
    WHEN round(pct_end - pct_start, 9) > 10 THEN 'charge'
    ELSE 'trip'
  END AS type
FROM zoned_moves
WHERE start_inside AND end_inside
