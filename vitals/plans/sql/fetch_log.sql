-- Fetch log: per run, window and kind; a window succeeds when all four kinds landed a batch.
WITH w AS (
  SELECT run_id, window_start, window_end, max(requested_at) AS fetched_at,
    count(DISTINCT endpoint) FILTER (WHERE batch_id IS NOT NULL) AS kinds_landed,
    arg_max(error, (requested_at, request_id)) FILTER (WHERE error IS NOT NULL AND error <> '') AS last_error
  FROM page_fetches GROUP BY 1, 2, 3
),
k AS (
  SELECT run_id, window_start, window_end, endpoint, max(batch_id) AS batch_id,
    sum(record_count) FILTER (WHERE batch_id IS NOT NULL) AS n
  FROM page_fetches GROUP BY 1, 2, 3, 4
),
e AS (SELECT unnest(['cycle', 'recovery', 'sleep', 'workout']) AS endpoint)
SELECT w.run_id, e.endpoint, timezone('UTC', w.window_start) AS window_start, timezone('UTC', w.window_end) AS window_end,
  timezone('UTC', w.fetched_at) AS fetched_at,
  CASE WHEN w.kinds_landed = 4 THEN 200 ELSE 0 END AS status_code,
  w.kinds_landed = 4 AS ok,
  CAST(CASE WHEN w.kinds_landed = 4 THEN coalesce(k.n, 0) ELSE 0 END AS BIGINT) AS record_count,
  CASE WHEN w.kinds_landed = 4 THEN k.batch_id END AS raw_path,
  CASE WHEN w.kinds_landed = 4 THEN NULL ELSE w.last_error END AS error
FROM w CROSS JOIN e
LEFT JOIN k ON k.run_id = w.run_id AND k.window_start = w.window_start AND k.window_end = w.window_end AND k.endpoint = e.endpoint
