-- Cycle times parsed to UTC, one row per distinct landing.
SELECT DISTINCT batch_id, pos, CASE WHEN regexp_full_match(start, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') AND NOT starts_with(start, '0000-') THEN timezone('UTC', try_cast(CASE WHEN regexp_full_match(start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN start || 'T00:00:00Z' WHEN regexp_matches(start, 'T[0-9:.]+$') THEN start || 'Z' ELSE start END AS TIMESTAMPTZ)) END AS start_ts, CASE WHEN regexp_full_match("end", '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') AND NOT starts_with("end", '0000-') THEN timezone('UTC', try_cast(CASE WHEN regexp_full_match("end", '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN "end" || 'T00:00:00Z' WHEN regexp_matches("end", 'T[0-9:.]+$') THEN "end" || 'Z' ELSE "end" END AS TIMESTAMPTZ)) END AS end_ts, CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') AND NOT starts_with(updated_at, '0000-') THEN timezone('UTC', try_cast(CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN updated_at || 'T00:00:00Z' WHEN regexp_matches(updated_at, 'T[0-9:.]+$') THEN updated_at || 'Z' ELSE updated_at END AS TIMESTAMPTZ)) END AS updated_ts
FROM cycle_records
