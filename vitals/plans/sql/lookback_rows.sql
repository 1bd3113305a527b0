-- Daily keys inside each subject's 90-day look-back (over a view named daily).
SELECT subject_id, date FROM (SELECT *, max(date) OVER (PARTITION BY subject_id) AS m FROM daily) t
WHERE date >= m - INTERVAL 90 DAY AND date <= m
