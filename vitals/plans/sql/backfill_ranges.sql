-- Each run's time range from its first start event's parameters.
WITH f AS (
  SELECT * FROM run_events WHERE event = 'start'
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY "at") = 1
),
p AS (
  SELECT run_id, subject_id, service, timezone('UTC', "at") AS now,
    json_extract_string(params_json, '$.since') AS since_text,
    json_extract_string(params_json, '$.until') AS until_text,
    TRY_CAST(json_extract_string(params_json, '$.days') AS DOUBLE) AS days,
    coalesce(TRY_CAST(json_extract_string(params_json, '$.since_hours') AS DOUBLE), 48) AS hours
  FROM f
),
r AS (
  SELECT run_id, subject_id,
    CASE WHEN service = 'backfill'
      THEN coalesce(CASE WHEN regexp_full_match(since_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') AND NOT starts_with(since_text, '0000-') THEN timezone('UTC', try_cast(CASE WHEN regexp_full_match(since_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN since_text || 'T00:00:00Z' WHEN regexp_matches(since_text, 'T[0-9:.]+$') THEN since_text || 'Z' ELSE since_text END AS TIMESTAMPTZ)) END, coalesce(CASE WHEN regexp_full_match(until_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') AND NOT starts_with(until_text, '0000-') THEN timezone('UTC', try_cast(CASE WHEN regexp_full_match(until_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN until_text || 'T00:00:00Z' WHEN regexp_matches(until_text, 'T[0-9:.]+$') THEN until_text || 'Z' ELSE until_text END AS TIMESTAMPTZ)) END, now) - to_microseconds(CAST(days * 86400000000 AS BIGINT)))
      ELSE now - to_microseconds(CAST(hours * 3600000000 AS BIGINT)) END AS range_start,
    CASE WHEN service = 'backfill' THEN coalesce(CASE WHEN regexp_full_match(until_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') AND NOT starts_with(until_text, '0000-') THEN timezone('UTC', try_cast(CASE WHEN regexp_full_match(until_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN until_text || 'T00:00:00Z' WHEN regexp_matches(until_text, 'T[0-9:.]+$') THEN until_text || 'Z' ELSE until_text END AS TIMESTAMPTZ)) END, now) ELSE now END AS range_end
  FROM p
)
SELECT run_id, subject_id, range_start, range_end,
  CASE WHEN range_start IS NULL THEN 'no start' WHEN range_start >= range_end THEN 'empty range' END AS error
FROM r
