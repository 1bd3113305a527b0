-- Backfill windows: each valid backfill range split into chunk_hours windows from its start.
WITH first_start AS (
  SELECT * FROM run_events WHERE event = 'start' AND service = 'backfill'
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY "at") = 1
),
p AS (
  SELECT run_id, "at" AS now,
    json_extract_string(params_json, '$.since') AS since_text,
    json_extract_string(params_json, '$.until') AS until_text,
    TRY_CAST(json_extract_string(params_json, '$.days') AS DOUBLE) AS days,
    TRY_CAST(json_extract_string(params_json, '$.chunk_hours') AS DOUBLE) AS chunk_hours
  FROM first_start
),
r AS (
  SELECT run_id, chunk_hours,
    coalesce(CASE WHEN regexp_full_match(until_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') AND NOT starts_with(until_text, '0000-') THEN timezone('UTC', try_cast(CASE WHEN regexp_full_match(until_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN until_text || 'T00:00:00Z' WHEN regexp_matches(until_text, 'T[0-9:.]+$') THEN until_text || 'Z' ELSE until_text END AS TIMESTAMPTZ)) END, timezone('UTC', now)) AS range_end,
    coalesce(CASE WHEN regexp_full_match(since_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') AND NOT starts_with(since_text, '0000-') THEN timezone('UTC', try_cast(CASE WHEN regexp_full_match(since_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN since_text || 'T00:00:00Z' WHEN regexp_matches(since_text, 'T[0-9:.]+$') THEN since_text || 'Z' ELSE since_text END AS TIMESTAMPTZ)) END, coalesce(CASE WHEN regexp_full_match(until_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') AND NOT starts_with(until_text, '0000-') THEN timezone('UTC', try_cast(CASE WHEN regexp_full_match(until_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN until_text || 'T00:00:00Z' WHEN regexp_matches(until_text, 'T[0-9:.]+$') THEN until_text || 'Z' ELSE until_text END AS TIMESTAMPTZ)) END, timezone('UTC', now)) - to_microseconds(CAST(days * 86400000000 AS BIGINT))) AS range_start
  FROM p
),
v AS (SELECT * FROM r WHERE range_start IS NOT NULL AND range_start < range_end AND chunk_hours > 0),
g AS (
  SELECT run_id, range_start, range_end, chunk_hours, unnest(range(0, CAST(ceil((epoch_us(range_end) - epoch_us(range_start)) / (chunk_hours * 3600000000)) AS BIGINT))) AS i
  FROM v
)
SELECT run_id, CAST(i + 1 AS INTEGER) AS window_index,
  range_start + to_microseconds(CAST(i * chunk_hours * 3600000000 AS BIGINT)) AS window_start,
  least(range_start + to_microseconds(CAST((i + 1) * chunk_hours * 3600000000 AS BIGINT)), range_end) AS window_end
FROM g
