-- Recovery landings under their daily names, with cycle key and parsed times.
SELECT DISTINCT batch_id, pos, subject_id, coalesce(cycle_id, cycle.id) AS cycle_key, sleep_id,
  CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') AND NOT starts_with(created_at, '0000-') THEN timezone('UTC', try_cast(CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN created_at || 'T00:00:00Z' WHEN regexp_matches(created_at, 'T[0-9:.]+$') THEN created_at || 'Z' ELSE created_at END AS TIMESTAMPTZ)) END AS created_at, CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') AND NOT starts_with(updated_at, '0000-') THEN timezone('UTC', try_cast(CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN updated_at || 'T00:00:00Z' WHEN regexp_matches(updated_at, 'T[0-9:.]+$') THEN updated_at || 'Z' ELSE updated_at END AS TIMESTAMPTZ)) END AS updated_at,
  CASE WHEN isnan(score.recovery_score) THEN NULL ELSE score.recovery_score END AS recovery_score, CASE WHEN isnan(score.hrv_rmssd_milli) THEN NULL ELSE score.hrv_rmssd_milli END AS hrv_rmssd_milli,
  CASE WHEN isnan(score.resting_heart_rate) THEN NULL ELSE score.resting_heart_rate END AS resting_hr, CASE WHEN isnan(score.spo2_percentage) THEN NULL ELSE score.spo2_percentage END AS spo2_pct,
  CASE WHEN isnan(score.skin_temp_celsius) THEN NULL ELSE score.skin_temp_celsius END AS skin_temp_c, score.user_calibrating AS score_user_calibrating
FROM recovery_records
