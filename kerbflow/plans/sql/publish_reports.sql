WITH records AS (
  SELECT provider, 'report_bike_details' AS report, trips_count AS trips FROM report_bike_details
  UNION ALL SELECT provider, 'report_daily_trips', count FROM report_daily_trips
  UNION ALL SELECT provider, 'report_neighborhood_trips', count FROM report_neighborhood_trips
  UNION ALL SELECT provider, 'report_ward_trips', count FROM report_ward_trips
  UNION ALL SELECT provider, 'report_trip_lines_straight', 1 FROM typed_trips
), owed AS (
  SELECT DISTINCT provider, unnest([
    'report_bike_details', 'report_daily_trips', 'report_neighborhood_trips', 'report_ward_trips',
    'report_trip_lines_straight']) AS report
  FROM typed_trips
)
SELECT provider, report, count(trips) AS row_count, coalesce(sum(trips), 0)::BIGINT AS trips_covered
FROM owed LEFT JOIN records USING (provider, report)
GROUP BY ALL
