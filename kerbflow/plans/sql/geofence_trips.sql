SELECT provider, trip_id, start_inside, end_inside, start_inside AND end_inside AS kept
FROM zoned_moves
