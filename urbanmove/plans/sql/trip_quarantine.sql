-- Distinct rejected trip rows with the reason.
WITH d AS (SELECT DISTINCT * FROM bike_trips
), chk AS (SELECT *, CASE WHEN regexp_full_match(starttime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(starttime, '%Y-%m-%d %H:%M:%S.%g') END AS st, CASE WHEN regexp_full_match(stoptime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(stoptime, '%Y-%m-%d %H:%M:%S.%g') END AS sp FROM d)
SELECT source_file, starttime, stoptime, tripduration, bikeid,
       CASE WHEN st IS NULL OR sp IS NULL THEN 'bad_time' ELSE 'negative_duration' END AS reason
FROM chk WHERE st IS NULL OR sp IS NULL OR tripduration < 0
