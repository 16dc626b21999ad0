SELECT provider, trip_id, bike_id, seq_start AS sighting_id_start, seq_end AS sighting_id_end,
  timestamp_start, timestamp_end, lat_start, lat_end, lon_start, lon_end,
  neghbor_start, neghbor_end, ward_start, ward_end
FROM zoned_moves
