-- Null, marker and malformed counts of the checked raw columns.
SELECT 'case_counts' AS table_name, 'date_of_interest' AS column_name, count(*) AS rows, count_if(date_of_interest IS NULL) AS nulls,
       count_if(date_of_interest IN ('', 'NULL')) AS markers,
       count_if(date_of_interest IS NOT NULL AND date_of_interest NOT IN ('', 'NULL') AND NOT coalesce(regexp_full_match(date_of_interest, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(date_of_interest, '%m/%d/%Y') IS NOT NULL, false)) AS bad
FROM case_counts
UNION ALL
SELECT 'transit_ridership' AS table_name, 'date' AS column_name, count(*) AS rows, count_if(date IS NULL) AS nulls,
       count_if(date IN ('', 'NULL')) AS markers,
       count_if(date IS NOT NULL AND date NOT IN ('', 'NULL') AND NOT coalesce(regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(date, '%m/%d/%Y') IS NOT NULL, false)) AS bad
FROM transit_ridership
UNION ALL
SELECT 'turnstile_counts' AS table_name, 'date' AS column_name, count(*) AS rows, count_if(date IS NULL) AS nulls,
       count_if(date IN ('', 'NULL')) AS markers,
       count_if(date IS NOT NULL AND date NOT IN ('', 'NULL') AND NOT coalesce(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL, false)) AS bad
FROM turnstile_counts
UNION ALL
SELECT 'turnstile_counts' AS table_name, 'entries' AS column_name, count(*) AS rows, count_if(entries IS NULL) AS nulls,
       count_if(entries IN ('', 'NULL')) AS markers,
       count_if(entries IS NOT NULL AND entries NOT IN ('', 'NULL') AND NOT coalesce(regexp_full_match(entries, '-?[0-9]+'), false)) AS bad
FROM turnstile_counts
UNION ALL
SELECT 'turnstile_counts' AS table_name, 'exits' AS column_name, count(*) AS rows, count_if(exits IS NULL) AS nulls,
       count_if(exits IN ('', 'NULL')) AS markers,
       count_if(exits IS NOT NULL AND exits NOT IN ('', 'NULL') AND NOT coalesce(regexp_full_match(exits, '-?[0-9]+'), false)) AS bad
FROM turnstile_counts
UNION ALL
SELECT 'turnstile_counts' AS table_name, 'borough' AS column_name, count(*) AS rows, count_if(borough IS NULL) AS nulls,
       count_if(borough IN ('', 'NULL')) AS markers,
       count_if(borough IS NOT NULL AND borough NOT IN ('', 'NULL') AND NOT coalesce(borough IN ('Bx', 'Bk', 'M', 'Q', 'SI'), false)) AS bad
FROM turnstile_counts
UNION ALL
SELECT 'bike_counters' AS table_name, 'installed' AS column_name, count(*) AS rows, count_if(installed IS NULL) AS nulls,
       count_if(installed IN ('', 'NULL')) AS markers,
       count_if(installed IS NOT NULL AND installed NOT IN ('', 'NULL') AND NOT coalesce(regexp_full_match(installed, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(installed, '%Y-%m-%d') IS NOT NULL, false)) AS bad
FROM bike_counters
UNION ALL
SELECT 'bike_counts' AS table_name, 'date' AS column_name, count(*) AS rows, count_if(date IS NULL) AS nulls,
       count_if(date IN ('', 'NULL')) AS markers,
       count_if(date IS NOT NULL AND date NOT IN ('', 'NULL') AND NOT coalesce(regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-9]{2}:[0-9]{2} (AM|PM)') AND try_strptime(date, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL, false)) AS bad
FROM bike_counts
UNION ALL
SELECT 'bike_trips' AS table_name, 'starttime' AS column_name, count(*) AS rows, count_if(starttime IS NULL) AS nulls,
       count_if(starttime IN ('', 'NULL')) AS markers,
       count_if(starttime IS NOT NULL AND starttime NOT IN ('', 'NULL') AND NOT coalesce(CASE WHEN regexp_full_match(starttime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(starttime, '%Y-%m-%d %H:%M:%S.%g') END IS NOT NULL, false)) AS bad
FROM bike_trips
UNION ALL
SELECT 'bike_trips' AS table_name, 'stoptime' AS column_name, count(*) AS rows, count_if(stoptime IS NULL) AS nulls,
       count_if(stoptime IN ('', 'NULL')) AS markers,
       count_if(stoptime IS NOT NULL AND stoptime NOT IN ('', 'NULL') AND NOT coalesce(CASE WHEN regexp_full_match(stoptime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(stoptime, '%Y-%m-%d %H:%M:%S.%g') END IS NOT NULL, false)) AS bad
FROM bike_trips
