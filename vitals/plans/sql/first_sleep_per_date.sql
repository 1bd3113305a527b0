-- First sleep landing (by landing order) per subject and sleep date.
WITH d AS (
  SELECT subject_id, batch_id, pos, landed_at, id, CAST(coalesce(CASE WHEN regexp_full_match(start, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') AND NOT starts_with(start, '0000-') THEN timezone('UTC', try_cast(CASE WHEN regexp_full_match(start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN start || 'T00:00:00Z' WHEN regexp_matches(start, 'T[0-9:.]+$') THEN start || 'Z' ELSE start END AS TIMESTAMPTZ)) END, CASE WHEN regexp_full_match("end", '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') AND NOT starts_with("end", '0000-') THEN timezone('UTC', try_cast(CASE WHEN regexp_full_match("end", '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN "end" || 'T00:00:00Z' WHEN regexp_matches("end", 'T[0-9:.]+$') THEN "end" || 'Z' ELSE "end" END AS TIMESTAMPTZ)) END) AS DATE) AS date
  FROM sleep_records
)
SELECT subject_id, date, batch_id, pos, id FROM d WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY subject_id, date ORDER BY landed_at, batch_id, pos) = 1
