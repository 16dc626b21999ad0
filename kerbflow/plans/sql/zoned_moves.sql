SELECT m.*, s.inside AS start_inside, e.inside AS end_inside,
  s.neghbor AS neghbor_start, e.neghbor AS neghbor_end, s.ward AS ward_start, e.ward AS ward_end
FROM numbered_moves m
JOIN zoned_observations s ON s.seq = seq_start
JOIN zoned_observations e ON e.seq = seq_end
