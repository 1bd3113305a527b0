-- Cycle facts collapsed to one row per subject and date: first non-null value in cycle order.
WITH
cyc_all AS (
  SELECT subject_id, batch_id, pos, landed_at, id AS cycle_id,
    CASE WHEN regexp_full_match(start, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') AND NOT starts_with(start, '0000-') THEN timezone('UTC', try_cast(CASE WHEN regexp_full_match(start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN start || 'T00:00:00Z' WHEN regexp_matches(start, 'T[0-9:.]+$') THEN start || 'Z' ELSE start END AS TIMESTAMPTZ)) END AS cycle_start, CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') AND NOT starts_with(updated_at, '0000-') THEN timezone('UTC', try_cast(CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN updated_at || 'T00:00:00Z' WHEN regexp_matches(updated_at, 'T[0-9:.]+$') THEN updated_at || 'Z' ELSE updated_at END AS TIMESTAMPTZ)) END AS u,
    CASE WHEN isnan(score.strain) THEN NULL ELSE score.strain END AS cycle_strain, CASE WHEN isnan(score.kilojoule) THEN NULL ELSE score.kilojoule END AS cycle_kilojoule,
    CASE WHEN isnan(score.average_heart_rate) THEN NULL ELSE score.average_heart_rate END AS cycle_avg_hr, CASE WHEN isnan(score.max_heart_rate) THEN NULL ELSE score.max_heart_rate END AS cycle_max_hr
  FROM cycle_records WHERE id IS NOT NULL
),
cyc AS (
  SELECT *, CAST(cycle_start AS DATE) AS date FROM cyc_all
  QUALIFY row_number() OVER (PARTITION BY subject_id, cycle_id ORDER BY (u IS NULL), u DESC, landed_at DESC, batch_id DESC, pos DESC) = 1
),
rec_all AS (
  SELECT subject_id, batch_id, pos, landed_at, coalesce(cycle_id, cycle.id) AS k, sleep_id,
    CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') AND NOT starts_with(created_at, '0000-') THEN timezone('UTC', try_cast(CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN created_at || 'T00:00:00Z' WHEN regexp_matches(created_at, 'T[0-9:.]+$') THEN created_at || 'Z' ELSE created_at END AS TIMESTAMPTZ)) END AS created, CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') AND NOT starts_with(updated_at, '0000-') THEN timezone('UTC', try_cast(CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN updated_at || 'T00:00:00Z' WHEN regexp_matches(updated_at, 'T[0-9:.]+$') THEN updated_at || 'Z' ELSE updated_at END AS TIMESTAMPTZ)) END AS updated,
    CASE WHEN isnan(score.recovery_score) THEN NULL ELSE score.recovery_score END AS recovery_score, CASE WHEN isnan(score.hrv_rmssd_milli) THEN NULL ELSE score.hrv_rmssd_milli END AS hrv_rmssd_milli,
    CASE WHEN isnan(score.resting_heart_rate) THEN NULL ELSE score.resting_heart_rate END AS resting_hr, CASE WHEN isnan(score.spo2_percentage) THEN NULL ELSE score.spo2_percentage END AS spo2_pct,
    CASE WHEN isnan(score.skin_temp_celsius) THEN NULL ELSE score.skin_temp_celsius END AS skin_temp_c, score.user_calibrating AS score_user_calibrating
  FROM recovery_records
),
rec_keyed AS (
  SELECT *, CASE WHEN sleep_id IS NOT NULL THEN k || ':' || sleep_id ELSE k END AS rid FROM rec_all WHERE k IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY subject_id, rid ORDER BY (updated IS NULL), updated DESC, landed_at DESC, batch_id DESC, pos DESC) = 1
),
rk AS (
  SELECT * FROM rec_keyed
  QUALIFY row_number() OVER (PARTITION BY subject_id, k ORDER BY (updated IS NULL), updated DESC, rid DESC) = 1
),
rl AS (
  SELECT *, CAST(coalesce(created, updated) AS DATE) AS date FROM rec_all
  WHERE k IS NULL AND coalesce(created, updated) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY subject_id, CAST(coalesce(created, updated) AS DATE)
                             ORDER BY (created IS NULL), created DESC, landed_at DESC, batch_id DESC, pos DESC) = 1
),
slp_all AS (
  SELECT subject_id, batch_id, pos, landed_at, id AS sleep_id, coalesce(cycle_id, cycle.id) AS k,
    CASE WHEN regexp_full_match(start, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') AND NOT starts_with(start, '0000-') THEN timezone('UTC', try_cast(CASE WHEN regexp_full_match(start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN start || 'T00:00:00Z' WHEN regexp_matches(start, 'T[0-9:.]+$') THEN start || 'Z' ELSE start END AS TIMESTAMPTZ)) END AS sleep_start, CASE WHEN regexp_full_match("end", '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') AND NOT starts_with("end", '0000-') THEN timezone('UTC', try_cast(CASE WHEN regexp_full_match("end", '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN "end" || 'T00:00:00Z' WHEN regexp_matches("end", 'T[0-9:.]+$') THEN "end" || 'Z' ELSE "end" END AS TIMESTAMPTZ)) END AS sleep_end, CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') AND NOT starts_with(updated_at, '0000-') THEN timezone('UTC', try_cast(CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN updated_at || 'T00:00:00Z' WHEN regexp_matches(updated_at, 'T[0-9:.]+$') THEN updated_at || 'Z' ELSE updated_at END AS TIMESTAMPTZ)) END AS u, nap,
    CASE WHEN isnan(score.sleep_performance_percentage) THEN NULL ELSE score.sleep_performance_percentage END AS sleep_perf_pct, CASE WHEN isnan(score.sleep_efficiency_percentage) THEN NULL ELSE score.sleep_efficiency_percentage END AS sleep_eff_pct,
    CASE WHEN isnan(score.sleep_consistency_percentage) THEN NULL ELSE score.sleep_consistency_percentage END AS sleep_consistency_pct, CASE WHEN isnan(score.respiratory_rate) THEN NULL ELSE score.respiratory_rate END AS resp_rate,
    score.stage_summary.total_in_bed_time_milli / 3600000.0 - score.stage_summary.total_awake_time_milli / 3600000.0 AS sleep_asleep_hours_est,
    CASE WHEN nap = false THEN 2 WHEN nap = true THEN 1 ELSE 0 END AS nap_rank
  FROM sleep_records WHERE id IS NOT NULL
),
slp AS (
  SELECT * FROM slp_all
  QUALIFY row_number() OVER (PARTITION BY subject_id, sleep_id ORDER BY (u IS NULL), u DESC, landed_at DESC, batch_id DESC, pos DESC) = 1
),
sk AS (
  SELECT * FROM slp WHERE k IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY subject_id, k ORDER BY nap_rank DESC, (sleep_start IS NULL), sleep_start DESC, sleep_id DESC) = 1
),
sl AS (
  SELECT *, CAST(coalesce(sleep_start, sleep_end) AS DATE) AS date FROM slp
  WHERE k IS NULL AND coalesce(sleep_start, sleep_end) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY subject_id, CAST(coalesce(sleep_start, sleep_end) AS DATE)
                             ORDER BY nap_rank DESC, (sleep_start IS NULL), sleep_start DESC, sleep_id DESC) = 1
),
facts AS (
  SELECT c.subject_id, c.cycle_id, c.date, c.cycle_start,
    c.cycle_strain, c.cycle_kilojoule, c.cycle_avg_hr, c.cycle_max_hr,
    CASE WHEN rk.subject_id IS NOT NULL THEN rk.recovery_score ELSE rl.recovery_score END AS recovery_score,
    CASE WHEN rk.subject_id IS NOT NULL THEN rk.hrv_rmssd_milli ELSE rl.hrv_rmssd_milli END AS hrv_rmssd_milli,
    CASE WHEN rk.subject_id IS NOT NULL THEN rk.resting_hr ELSE rl.resting_hr END AS resting_hr,
    CASE WHEN rk.subject_id IS NOT NULL THEN rk.spo2_pct ELSE rl.spo2_pct END AS spo2_pct,
    CASE WHEN rk.subject_id IS NOT NULL THEN rk.skin_temp_c ELSE rl.skin_temp_c END AS skin_temp_c,
    CASE WHEN rk.subject_id IS NOT NULL THEN rk.score_user_calibrating ELSE rl.score_user_calibrating END AS score_user_calibrating,
    CASE WHEN sk.subject_id IS NOT NULL THEN sk.sleep_perf_pct ELSE sl.sleep_perf_pct END AS sleep_perf_pct,
    CASE WHEN sk.subject_id IS NOT NULL THEN sk.sleep_eff_pct ELSE sl.sleep_eff_pct END AS sleep_eff_pct,
    CASE WHEN sk.subject_id IS NOT NULL THEN sk.sleep_consistency_pct ELSE sl.sleep_consistency_pct END AS sleep_consistency_pct,
    CASE WHEN sk.subject_id IS NOT NULL THEN sk.resp_rate ELSE sl.resp_rate END AS resp_rate,
    CASE WHEN sk.subject_id IS NOT NULL THEN sk.sleep_asleep_hours_est ELSE sl.sleep_asleep_hours_est END AS sleep_asleep_hours_est
  FROM cyc c
  LEFT JOIN rk ON rk.subject_id = c.subject_id AND rk.k = c.cycle_id
  LEFT JOIN sk ON sk.subject_id = c.subject_id AND sk.k = c.cycle_id
  LEFT JOIN rl ON rl.subject_id = c.subject_id AND rl.date = c.date
  LEFT JOIN sl ON sl.subject_id = c.subject_id AND sl.date = c.date
  WHERE c.cycle_start IS NOT NULL
),
collapsed AS (
  SELECT subject_id, date,
    first(recovery_score ORDER BY cycle_start, cycle_id) FILTER (WHERE recovery_score IS NOT NULL) AS recovery_score,
    first(hrv_rmssd_milli ORDER BY cycle_start, cycle_id) FILTER (WHERE hrv_rmssd_milli IS NOT NULL) AS hrv_rmssd_milli,
    first(resting_hr ORDER BY cycle_start, cycle_id) FILTER (WHERE resting_hr IS NOT NULL) AS resting_hr,
    first(spo2_pct ORDER BY cycle_start, cycle_id) FILTER (WHERE spo2_pct IS NOT NULL) AS spo2_pct,
    first(skin_temp_c ORDER BY cycle_start, cycle_id) FILTER (WHERE skin_temp_c IS NOT NULL) AS skin_temp_c,
    first(score_user_calibrating ORDER BY cycle_start, cycle_id) FILTER (WHERE score_user_calibrating IS NOT NULL) AS score_user_calibrating,
    first(sleep_perf_pct ORDER BY cycle_start, cycle_id) FILTER (WHERE sleep_perf_pct IS NOT NULL) AS sleep_perf_pct,
    first(sleep_eff_pct ORDER BY cycle_start, cycle_id) FILTER (WHERE sleep_eff_pct IS NOT NULL) AS sleep_eff_pct,
    first(sleep_consistency_pct ORDER BY cycle_start, cycle_id) FILTER (WHERE sleep_consistency_pct IS NOT NULL) AS sleep_consistency_pct,
    first(resp_rate ORDER BY cycle_start, cycle_id) FILTER (WHERE resp_rate IS NOT NULL) AS resp_rate,
    first(sleep_asleep_hours_est ORDER BY cycle_start, cycle_id) FILTER (WHERE sleep_asleep_hours_est IS NOT NULL) AS sleep_asleep_hours_est,
    first(cycle_strain ORDER BY cycle_start, cycle_id) FILTER (WHERE cycle_strain IS NOT NULL) AS cycle_strain,
    first(cycle_kilojoule ORDER BY cycle_start, cycle_id) FILTER (WHERE cycle_kilojoule IS NOT NULL) AS cycle_kilojoule,
    first(cycle_avg_hr ORDER BY cycle_start, cycle_id) FILTER (WHERE cycle_avg_hr IS NOT NULL) AS cycle_avg_hr,
    first(cycle_max_hr ORDER BY cycle_start, cycle_id) FILTER (WHERE cycle_max_hr IS NOT NULL) AS cycle_max_hr
  FROM facts GROUP BY subject_id, date
)
SELECT * FROM collapsed
