SELECT file_path, pos, provider, timestamp, bike_id, lat, lon, battery FROM ingest_snapshots
