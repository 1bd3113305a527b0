-- Sleep stage durations in hours and estimated hours asleep, per distinct landing.
SELECT DISTINCT batch_id, pos,
  score.stage_summary.total_in_bed_time_milli / 3600000.0 AS stage_total_in_bed_time_hours,
  score.stage_summary.total_awake_time_milli / 3600000.0 AS stage_total_awake_time_hours,
  score.stage_summary.total_light_sleep_time_milli / 3600000.0 AS stage_total_light_sleep_time_hours,
  score.stage_summary.total_slow_wave_sleep_time_milli / 3600000.0 AS stage_total_slow_wave_sleep_time_hours,
  score.stage_summary.total_rem_sleep_time_milli / 3600000.0 AS stage_total_rem_sleep_time_hours,
  score.stage_summary.total_in_bed_time_milli / 3600000.0 - score.stage_summary.total_awake_time_milli / 3600000.0 AS sleep_asleep_hours_est
FROM sleep_records
