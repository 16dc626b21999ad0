SELECT * FROM daily_rides JOIN weather_by_day USING (date)
