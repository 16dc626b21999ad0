SELECT *, row_number() OVER (
    PARTITION BY provider
    ORDER BY if(regexp_full_match(bike_id, '[0-9]{1,18}'), bike_id, NULL)::BIGINT DESC NULLS LAST,
      bike_id DESC, timestamp_start
  ) AS trip_id
FROM observation_pairs
WHERE moved
