-- Main sleep per cycle among the newest sleep versions.
WITH s AS (
  SELECT subject_id, batch_id, pos, landed_at, id AS sleep_id, coalesce(cycle_id, cycle.id) AS cycle_key,
    CASE WHEN regexp_full_match(start, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') AND NOT starts_with(start, '0000-') THEN timezone('UTC', try_cast(CASE WHEN regexp_full_match(start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN start || 'T00:00:00Z' WHEN regexp_matches(start, 'T[0-9:.]+$') THEN start || 'Z' ELSE start END AS TIMESTAMPTZ)) END AS st, CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') AND NOT starts_with(updated_at, '0000-') THEN timezone('UTC', try_cast(CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN updated_at || 'T00:00:00Z' WHEN regexp_matches(updated_at, 'T[0-9:.]+$') THEN updated_at || 'Z' ELSE updated_at END AS TIMESTAMPTZ)) END AS u, CASE WHEN nap = false THEN 2 WHEN nap = true THEN 1 ELSE 0 END AS nap_rank
  FROM sleep_records WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY subject_id, id ORDER BY (u IS NULL), u DESC, landed_at DESC, batch_id DESC, pos DESC) = 1
)
SELECT subject_id, cycle_key, sleep_id FROM s WHERE cycle_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY subject_id, cycle_key ORDER BY nap_rank DESC, (st IS NULL), st DESC, sleep_id DESC) = 1
