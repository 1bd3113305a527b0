-- Synthesised record id of each recovery landing.
SELECT DISTINCT batch_id, pos, subject_id,
  CASE WHEN coalesce(cycle_id, cycle.id) IS NOT NULL THEN
    CASE WHEN sleep_id IS NOT NULL THEN coalesce(cycle_id, cycle.id) || ':' || sleep_id ELSE coalesce(cycle_id, cycle.id) END
  END AS record_id
FROM recovery_records
