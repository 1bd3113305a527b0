-- The cycle each sleep and recovery landing names.
SELECT DISTINCT 'sleep' AS endpoint, batch_id, pos, subject_id, coalesce(cycle_id, cycle.id) AS cycle_key FROM sleep_records
UNION ALL
SELECT DISTINCT 'recovery' AS endpoint, batch_id, pos, subject_id, coalesce(cycle_id, cycle.id) AS cycle_key FROM recovery_records
