SELECT file_path, pos, provider, timestamp,
  coalesce(entry ->> 'bike_id', entry ->> 'bikeId') AS bike_id,
  list_filter([try_cast(entry ->> 'lat' AS DOUBLE)], lambda x: isfinite(x))[1] AS lat,
  list_filter([try_cast(entry ->> 'lon' AS DOUBLE)], lambda x: isfinite(x))[1] AS lon,
  MAP {'1': 1, 'true': 1, '0': 0, 'false': 0}
    [coalesce(entry ->> 'is_reserved', entry ->> 'isReserved')] AS is_reserved,
  MAP {'1': 1, 'true': 1, '0': 0, 'false': 0}
    [coalesce(entry ->> 'is_disabled', entry ->> 'isDisabled')] AS is_disabled,
  coalesce(entry ->> 'vehicle_type', entry ->> 'jump_vehicle_type') AS vehicle_type,
  entry ->> 'name' AS name,
  entry ->> 'jump_ebike_battery_level' AS battery
FROM sent_entries
