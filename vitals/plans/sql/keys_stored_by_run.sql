-- Per run, the record keys whose first landing is in one of its batches.
WITH landed AS (
  SELECT 'cycle' AS endpoint, subject_id, id AS record_id, landed_at, batch_id, pos FROM cycle_records
  UNION ALL SELECT 'sleep', subject_id, id, landed_at, batch_id, pos FROM sleep_records
  UNION ALL SELECT 'workout', subject_id, id, landed_at, batch_id, pos FROM workout_records
  UNION ALL SELECT 'recovery', subject_id, coalesce(cycle_id, cycle.id) || coalesce(':' || sleep_id, ''), landed_at, batch_id, pos FROM recovery_records
),
first AS (SELECT batch_id FROM landed WHERE record_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY endpoint, subject_id, record_id ORDER BY landed_at, batch_id, pos) = 1),
counts AS (
  SELECT run_id, count(*) AS inserted
  FROM first JOIN (SELECT DISTINCT batch_id, run_id FROM page_fetches) USING (batch_id) GROUP BY run_id
)
SELECT run_id, coalesce(inserted, 0) AS inserted FROM (SELECT DISTINCT run_id FROM run_events) LEFT JOIN counts USING (run_id)
