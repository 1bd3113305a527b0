-- Latest successful run per service and overall (ties: greatest run id).
WITH rl AS (
WITH s AS (
  SELECT * FROM run_events WHERE event = 'start'
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY "at" DESC, params_json DESC NULLS LAST) = 1
),
f AS (
  SELECT * FROM run_events WHERE event = 'finish'
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY "at" DESC, ok DESC NULLS LAST, notes DESC NULLS LAST, error DESC NULLS LAST) = 1
),
r AS (SELECT run_id, max(subject_id) AS subject_id, max(service) AS service FROM run_events GROUP BY run_id)
SELECT r.run_id, r.subject_id, r.service, timezone('UTC', s."at") AS started_at,
  CASE WHEN f."at" >= s."at" THEN timezone('UTC', f."at") END AS finished_at,
  CASE WHEN f."at" >= s."at" THEN f.ok END AS ok,
  s.params_json,
  CASE WHEN f."at" >= s."at" THEN f.notes END AS notes
FROM r LEFT JOIN s USING (run_id) LEFT JOIN f USING (run_id)
),
ok AS (SELECT * FROM rl WHERE ok)
SELECT service, run_id, subject_id, started_at, finished_at FROM ok
QUALIFY row_number() OVER (PARTITION BY service ORDER BY finished_at DESC, run_id DESC) = 1
UNION ALL
SELECT 'all' AS service, run_id, subject_id, started_at, finished_at FROM ok
QUALIFY row_number() OVER (ORDER BY finished_at DESC, run_id DESC) = 1
