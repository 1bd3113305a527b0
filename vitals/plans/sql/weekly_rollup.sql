-- Weekly report over a view named daily: 90-day look-back per subject, rolling
-- 14-row baselines (at least 5 values), flags, fatigue levels, Tuesday-to-Monday weeks.
WITH
lb AS (
  SELECT * FROM (SELECT *, max(date) OVER (PARTITION BY subject_id) AS latest FROM daily) t
  WHERE date >= latest - INTERVAL 90 DAY AND date <= latest
),
base AS (
  SELECT *,
    CASE WHEN count(hrv_rmssd_milli) OVER w >= 5 THEN avg(hrv_rmssd_milli) OVER w END AS hrv14,
    CASE WHEN count(resting_hr) OVER w >= 5 THEN avg(resting_hr) OVER w END AS rhr14
  FROM lb WINDOW w AS (PARTITION BY subject_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
flags AS (
  SELECT *,
    coalesce(hrv_rmssd_milli < 0.9 * hrv14, false) AS flag_low_hrv,
    coalesce(resting_hr > rhr14 + 3, false) AS flag_high_rhr,
    coalesce(sleep_asleep_hours_est < 6.5, false) AS flag_low_sleep,
    coalesce(cycle_strain >= 14, false) AS flag_high_strain
  FROM base
),
lv AS (
  SELECT *, (CAST(flag_low_hrv AS INT) + CAST(flag_high_rhr AS INT) + CAST(flag_low_sleep AS INT)) AS n,
    CAST(date_trunc('week', date - INTERVAL 1 DAY) AS DATE) + 7 AS week_end
  FROM flags
)
SELECT subject_id,
  strftime(week_end - 6, '%Y-%m-%d') || '/' || strftime(week_end, '%Y-%m-%d') AS week,
  CAST(week_end - 6 AS DATE) AS week_start, CAST(week_end AS DATE) AS week_end,
  avg(recovery_score) AS avg_recovery, avg(hrv_rmssd_milli) AS avg_hrv_rmssd_milli, avg(resting_hr) AS avg_resting_hr,
  avg(sleep_asleep_hours_est) AS avg_sleep_hours, avg(resp_rate) AS avg_resp_rate,
  coalesce(sum(cycle_strain), 0) AS sum_cycle_strain, coalesce(sum(cycle_kilojoule), 0) AS sum_cycle_kj,
  CAST(coalesce(sum(workout_count), 0) AS BIGINT) AS sum_workout_count, coalesce(sum(workout_minutes), 0) AS sum_workout_minutes,
  coalesce(sum(workout_strain_sum), 0) AS sum_workout_strain, coalesce(sum(workout_kj_sum), 0) AS sum_workout_kj,
  count(*) FILTER (WHERE n >= 2) AS flag_fatigue_red, count(*) FILTER (WHERE n >= 1) AS flag_fatigue_yellow,
  count(*) FILTER (WHERE flag_high_strain) AS flag_high_strain, count(*) FILTER (WHERE flag_low_sleep) AS flag_low_sleep,
  count(*) FILTER (WHERE flag_low_hrv) AS flag_low_hrv, count(*) FILTER (WHERE flag_high_rhr) AS flag_high_rhr
FROM lv GROUP BY subject_id, week_end
