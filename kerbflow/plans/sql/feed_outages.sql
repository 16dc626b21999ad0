WITH gaps AS (
  SELECT provider, timestamp AS gap_start,
    lead(timestamp) OVER (PARTITION BY provider ORDER BY timestamp) AS gap_end,
    epoch_ms(gap_end) - epoch_ms(gap_start) AS gap_ms, size AS vehicles_before
  FROM poll_sizes
  QUALIFY gap_ms > 900000
)
SELECT gaps.*, count(trip_id) AS moves_across
FROM gaps LEFT JOIN numbered_moves m
  ON m.provider = gaps.provider AND timestamp_start <= gap_start AND timestamp_end >= gap_end
GROUP BY ALL
