-- Sleep landings under their daily names, with bounds, nap flag, state and stage milliseconds.
SELECT DISTINCT batch_id, pos, subject_id, id AS sleep_id, coalesce(cycle_id, cycle.id) AS cycle_key,
  CASE WHEN regexp_full_match(start, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') AND NOT starts_with(start, '0000-') THEN timezone('UTC', try_cast(CASE WHEN regexp_full_match(start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN start || 'T00:00:00Z' WHEN regexp_matches(start, 'T[0-9:.]+$') THEN start || 'Z' ELSE start END AS TIMESTAMPTZ)) END AS sleep_start, CASE WHEN regexp_full_match("end", '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') AND NOT starts_with("end", '0000-') THEN timezone('UTC', try_cast(CASE WHEN regexp_full_match("end", '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN "end" || 'T00:00:00Z' WHEN regexp_matches("end", 'T[0-9:.]+$') THEN "end" || 'Z' ELSE "end" END AS TIMESTAMPTZ)) END AS sleep_end, nap, score_state AS sleep_score_state,
  CASE WHEN isnan(score.sleep_performance_percentage) THEN NULL ELSE score.sleep_performance_percentage END AS sleep_perf_pct, CASE WHEN isnan(score.sleep_efficiency_percentage) THEN NULL ELSE score.sleep_efficiency_percentage END AS sleep_eff_pct,
  CASE WHEN isnan(score.sleep_consistency_percentage) THEN NULL ELSE score.sleep_consistency_percentage END AS sleep_consistency_pct, CASE WHEN isnan(score.respiratory_rate) THEN NULL ELSE score.respiratory_rate END AS resp_rate,
  score.stage_summary.total_in_bed_time_milli AS stage_total_in_bed_time_milli,
  score.stage_summary.total_awake_time_milli AS stage_total_awake_time_milli
FROM sleep_records
