-- DuckDB has no XML parser. These patterns hold for the router's own way of writing GPX.
WITH tracks AS (
  SELECT response_id, regexp_extract_all(
      split_part(split_part(body, '</trk>', 1), '</trkseg>', 1), '<trkpt [^>]*>') AS points
  FROM current_replies
  WHERE req_type = 'gpx' AND ends_with(body, '</gpx>')
), points AS (
  SELECT response_id, (generate_subscripts(points, 1) - 1)::INT AS pos,
    try_cast(regexp_extract(unnest(points), 'lat="([^"]*)"', 1) AS DOUBLE) AS lat,
    try_cast(regexp_extract(unnest(points), 'lon="([^"]*)"', 1) AS DOUBLE) AS lon
  FROM tracks
)
SELECT * FROM points
QUALIFY bool_and(coalesce(isfinite(lat + lon), false)) OVER (PARTITION BY response_id)
