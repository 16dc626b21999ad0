SELECT provider, timestamp_start::DATE AS date, count(*) AS count
FROM typed_trips
WHERE type = 'trip'
GROUP BY ALL
