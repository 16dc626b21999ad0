WITH lives AS (
  SELECT provider, bike_id, list(DISTINCT date_trunc('week', timestamp)::DATE) AS weeks,
    list_min(weeks) AS cohort_week, list_max(weeks) AS last_week
  FROM observations
  GROUP BY provider, bike_id
), ages AS (
  SELECT provider, cohort_week,
    unnest(generate_series(0, (max(last_week) - cohort_week) // 7))::INT AS age_weeks
  FROM lives
  GROUP BY provider, cohort_week
)
SELECT provider, cohort_week, age_weeks, count(*) AS cohort_size,
  count(*) FILTER (list_contains(weeks, cohort_week + 7 * age_weeks)) AS seen,
  count(*) FILTER (last_week >= cohort_week + 7 * age_weeks) AS surviving
FROM ages JOIN lives USING (provider, cohort_week)
GROUP BY ALL
