-- Position of each daily row in its subject's date order (over a view named daily).
SELECT subject_id, date, row_number() OVER (PARTITION BY subject_id ORDER BY date ASC NULLS LAST) AS seq FROM daily
