SELECT * FROM feed_observations WHERE file_path IN (SELECT file_path FROM trial_files)
