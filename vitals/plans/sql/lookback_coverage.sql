-- Per subject over a view named daily: 90-day look-back bounds, rows inside, days without sleep hours.
SELECT subject_id, CAST(max(date) - INTERVAL 90 DAY AS DATE) AS window_start, max(date) AS window_end,
  count(*) FILTER (WHERE date >= m - INTERVAL 90 DAY) AS "rows",
  count(*) FILTER (WHERE date >= m - INTERVAL 90 DAY AND sleep_asleep_hours_est IS NULL) AS missing_sleep
FROM (SELECT *, max(date) OVER (PARTITION BY subject_id) AS m FROM daily) t
GROUP BY subject_id
