-- let observations = on_time_observations
SELECT * FROM report_daily_trips
