WITH RECURSIVE reach AS (
  SELECT unnest(['car', 'bike', 'foot']) AS profile, node_id, node_id AS other FROM road_nodes
  UNION
  SELECT r.profile, node_id, dst
  FROM reach r JOIN usable_edges e ON e.profile = r.profile AND src = other
), groups AS (
  SELECT profile, node_id, min(other) AS component, count(*) AS nodes
  FROM (SELECT * FROM reach INTERSECT SELECT profile, other, node_id FROM reach)
  GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY profile ORDER BY nodes DESC, component) = 1 AS is_main
FROM groups
