-- Each line is cut at every grid line; its ends and the middles of its pieces name its cells.
WITH cut AS (
  SELECT *, list_sort([0, 0, 1, 1]
      || [(250 * x - x_start) / (x_end - x_start) FOR x IN range(
        floor(least(x_start, x_end) / 250)::BIGINT + 1,
        ceil(greatest(x_start, x_end) / 250)::BIGINT)]
      || [(250 * y - y_start) / (y_end - y_start) FOR y IN range(
        floor(least(y_start, y_end) / 250)::BIGINT + 1,
        ceil(greatest(y_start, y_end) / 250)::BIGINT)]
    ) AS cuts
  FROM projected_trips
), middles AS (
  SELECT *, (unnest(cuts[:-2]) + unnest(cuts[2:])) / 2 AS t FROM cut
)
SELECT floor((x_start + t * (x_end - x_start)) / 250)::BIGINT AS cell_x,
  floor((y_start + t * (y_end - y_start)) / 250)::BIGINT AS cell_y,
  count(DISTINCT (provider, trip_id)) AS lines, count(*) FILTER (t = 0) AS starts
FROM middles
GROUP BY ALL
