SELECT try_strptime(obs_date, '%m/%d/%Y')::DATE AS date,
  max(awnd) FILTER (isfinite(awnd)) AS avg_wind,
  max(prcp) FILTER (isfinite(prcp)) AS precipitation,
  max(tmax) FILTER (isfinite(tmax)) AS max_temp
FROM daily_weather
WHERE regexp_full_match(obs_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND date IS NOT NULL
GROUP BY ALL
