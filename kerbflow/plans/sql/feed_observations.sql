SELECT row_number() OVER (ORDER BY file_path, pos) AS seq, *, NULL::DOUBLE AS battery_pct
FROM ingest_snapshots
WHERE bike_id IS NOT NULL
