-- Record store: every keyed landing applied in landing order; a landing is kept
-- unless both times are known and it is older than the newest earlier time.
WITH env AS (
  SELECT 'cycle' AS endpoint, subject_id, id AS record_id, batch_id, pos, CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') AND NOT starts_with(updated_at, '0000-') THEN timezone('UTC', try_cast(CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN updated_at || 'T00:00:00Z' WHEN regexp_matches(updated_at, 'T[0-9:.]+$') THEN updated_at || 'Z' ELSE updated_at END AS TIMESTAMPTZ)) END AS updated_at, landed_at AS ingested_at
  FROM cycle_records
  UNION ALL
  SELECT 'sleep' AS endpoint, subject_id, id AS record_id, batch_id, pos, CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') AND NOT starts_with(updated_at, '0000-') THEN timezone('UTC', try_cast(CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN updated_at || 'T00:00:00Z' WHEN regexp_matches(updated_at, 'T[0-9:.]+$') THEN updated_at || 'Z' ELSE updated_at END AS TIMESTAMPTZ)) END AS updated_at, landed_at AS ingested_at
  FROM sleep_records
  UNION ALL
  SELECT 'workout' AS endpoint, subject_id, id AS record_id, batch_id, pos, CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') AND NOT starts_with(updated_at, '0000-') THEN timezone('UTC', try_cast(CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN updated_at || 'T00:00:00Z' WHEN regexp_matches(updated_at, 'T[0-9:.]+$') THEN updated_at || 'Z' ELSE updated_at END AS TIMESTAMPTZ)) END AS updated_at, landed_at AS ingested_at
  FROM workout_records
  UNION ALL
  SELECT 'recovery' AS endpoint, subject_id, CASE WHEN coalesce(cycle_id, cycle.id) IS NOT NULL THEN CASE WHEN sleep_id IS NOT NULL THEN coalesce(cycle_id, cycle.id) || ':' || sleep_id ELSE coalesce(cycle_id, cycle.id) END END AS record_id, batch_id, pos, CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') AND NOT starts_with(updated_at, '0000-') THEN timezone('UTC', try_cast(CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN updated_at || 'T00:00:00Z' WHEN regexp_matches(updated_at, 'T[0-9:.]+$') THEN updated_at || 'Z' ELSE updated_at END AS TIMESTAMPTZ)) END AS updated_at, landed_at AS ingested_at
  FROM recovery_records
),
keyed AS (SELECT DISTINCT * FROM env WHERE record_id IS NOT NULL),
marked AS (
  SELECT *, max(updated_at) OVER (PARTITION BY endpoint, subject_id, record_id ORDER BY ingested_at, batch_id, pos
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM keyed
),
accepted AS (
  SELECT * FROM marked WHERE updated_at IS NULL OR prev_max IS NULL OR updated_at >= prev_max
)
SELECT a.endpoint, a.subject_id, a.record_id, m.updated_at, timezone('UTC', a.ingested_at) AS ingested_at, a.batch_id, a.pos
FROM (SELECT * FROM accepted
      QUALIFY row_number() OVER (PARTITION BY endpoint, subject_id, record_id ORDER BY ingested_at DESC, batch_id DESC, pos DESC) = 1) a
JOIN (SELECT endpoint, subject_id, record_id, max(updated_at) AS updated_at FROM keyed GROUP BY ALL) m
  USING (endpoint, subject_id, record_id)
