-- Workout totals per subject and UTC start date over the newest workout versions.
WITH wk AS (
  SELECT subject_id, batch_id, pos, landed_at, id, CASE WHEN regexp_full_match(start, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') AND NOT starts_with(start, '0000-') THEN timezone('UTC', try_cast(CASE WHEN regexp_full_match(start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN start || 'T00:00:00Z' WHEN regexp_matches(start, 'T[0-9:.]+$') THEN start || 'Z' ELSE start END AS TIMESTAMPTZ)) END AS s, CASE WHEN regexp_full_match("end", '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') AND NOT starts_with("end", '0000-') THEN timezone('UTC', try_cast(CASE WHEN regexp_full_match("end", '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN "end" || 'T00:00:00Z' WHEN regexp_matches("end", 'T[0-9:.]+$') THEN "end" || 'Z' ELSE "end" END AS TIMESTAMPTZ)) END AS e, CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') AND NOT starts_with(updated_at, '0000-') THEN timezone('UTC', try_cast(CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN updated_at || 'T00:00:00Z' WHEN regexp_matches(updated_at, 'T[0-9:.]+$') THEN updated_at || 'Z' ELSE updated_at END AS TIMESTAMPTZ)) END AS u,
    coalesce(CASE WHEN isnan(strain) THEN NULL ELSE strain END, CASE WHEN isnan(score.strain) THEN NULL ELSE score.strain END) AS strain, coalesce(CASE WHEN isnan(kilojoule) THEN NULL ELSE kilojoule END, CASE WHEN isnan(score.kilojoule) THEN NULL ELSE score.kilojoule END) AS kj,
    duration_milli, CASE WHEN isnan(score.average_heart_rate) THEN NULL ELSE score.average_heart_rate END AS avg_hr, CASE WHEN isnan(score.max_heart_rate) THEN NULL ELSE score.max_heart_rate END AS max_hr
  FROM workout_records WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY subject_id, id ORDER BY (u IS NULL), u DESC, landed_at DESC, batch_id DESC, pos DESC) = 1
)
SELECT subject_id, CAST(s AS DATE) AS date, count(*) AS workout_count,
  coalesce(sum(coalesce(CAST(duration_milli AS DOUBLE), (epoch_us(e) - epoch_us(s)) / 1000.0)), 0) / 60000.0 AS workout_minutes,
  coalesce(sum(strain), 0) AS workout_strain_sum, coalesce(sum(kj), 0) AS workout_kj_sum,
  avg(avg_hr) AS workout_avg_hr_mean, max(max_hr) AS workout_max_hr_max
FROM wk WHERE s IS NOT NULL GROUP BY 1, 2
