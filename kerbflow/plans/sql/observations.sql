SELECT * FROM archived_observations
