-- The first landing of every record key.
WITH landed AS (
  SELECT 'cycle' AS endpoint, subject_id, id AS record_id, landed_at, batch_id, pos FROM cycle_records
  UNION ALL SELECT 'sleep', subject_id, id, landed_at, batch_id, pos FROM sleep_records
  UNION ALL SELECT 'workout', subject_id, id, landed_at, batch_id, pos FROM workout_records
  UNION ALL SELECT 'recovery', subject_id, coalesce(cycle_id, cycle.id) || coalesce(':' || sleep_id, ''), landed_at, batch_id, pos FROM recovery_records
)
SELECT * FROM landed WHERE record_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY endpoint, subject_id, record_id ORDER BY landed_at, batch_id, pos) = 1
