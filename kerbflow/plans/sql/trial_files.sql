SELECT file_path, provider
FROM validate_snapshots
WHERE status != 'ignored'
QUALIFY row_number() OVER (PARTITION BY provider ORDER BY file_path) <= 2000
