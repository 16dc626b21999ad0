SELECT * FROM archived_observations WHERE on_time
