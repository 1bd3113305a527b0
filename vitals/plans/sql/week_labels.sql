-- Tuesday-to-Monday week of each distinct daily date (over a view named daily).
WITH d AS (SELECT DISTINCT date FROM daily),
e AS (SELECT date, CAST(date_trunc('week', date - INTERVAL 1 DAY) AS DATE) + 7 AS we FROM d)
SELECT date, strftime(we - 6, '%Y-%m-%d') || '/' || strftime(we, '%Y-%m-%d') AS week, CAST(we - 6 AS DATE) AS week_start, CAST(we AS DATE) AS week_end FROM e
