-- let observations = trial_observations
SELECT provider,
  (SELECT count(*) FROM trial_files WHERE provider = p.provider) AS files,
  (SELECT max(file_path) FROM trial_files WHERE provider = p.provider) AS last_file,
  (SELECT count(*) FROM observations WHERE provider = p.provider) AS observations,
  (SELECT count(*) FROM clean_trips WHERE provider = p.provider) AS trips,
  (SELECT coalesce(sum(distance), 0) FROM clean_trips WHERE provider = p.provider) AS distance,
  (SELECT count(*) FROM clean_bike_routes WHERE provider = p.provider AND pos = 0) AS routed_lines
FROM providers p
