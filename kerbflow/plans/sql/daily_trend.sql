WITH calendar AS (
  SELECT provider, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
  FROM daily_rides
  GROUP BY provider
), days AS (
  SELECT provider, date, coalesce(count, 0) AS trips
  FROM calendar LEFT JOIN daily_rides USING (provider, date)
)
SELECT *, avg(trips) OVER (history ROWS 6 PRECEDING) AS mean_7d,
  trips - lag(trips, 7) OVER history AS week_change,
  trips / nullif(sum(trips) OVER (PARTITION BY date), 0) AS share,
  week_change IS NOT NULL
    AND trips > 2 * avg(trips) OVER (history ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS spike
FROM days
WINDOW history AS (PARTITION BY provider ORDER BY date)
