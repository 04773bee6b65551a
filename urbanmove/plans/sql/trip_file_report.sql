-- Rows, repeats, late rows, rejects and start-time span per delivering file.
WITH a AS (SELECT *, CASE WHEN regexp_full_match(starttime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(starttime, '%Y-%m-%d %H:%M:%S.%g') END AS st, CASE WHEN regexp_full_match(stoptime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(stoptime, '%Y-%m-%d %H:%M:%S.%g') END AS sp,
         strptime(regexp_extract(source_file, '([0-9]{6})', 1) || '01', '%Y%m%d')::DATE AS month_start FROM bike_trips)
SELECT source_file, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM bike_trips b WHERE b.source_file = a.source_file)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bike_trips b WHERE b.source_file = a.source_file)) AS repeated_rows,
       count_if(try_strptime(substr(starttime, 1, 10), '%Y-%m-%d')::DATE < month_start) AS late_rows,
       count_if(st IS NULL OR sp IS NULL OR tripduration < 0) AS rejected_rows,
       min(st) AS first_start, max(st) AS last_start
FROM a GROUP BY source_file
