SELECT * FROM road_edges
WHERE profile IN ('car', 'bike', 'foot') AND time_ms > 0 AND isfinite(length_m) AND length_m >= 0
  AND src IN (SELECT node_id FROM road_nodes) AND dst IN (SELECT node_id FROM road_nodes)
