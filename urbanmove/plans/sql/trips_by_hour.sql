-- Hour profile per year and day type with trips per active day.
WITH d AS (SELECT DISTINCT * FROM bike_trips
), chk AS (
  SELECT *, CASE WHEN regexp_full_match(starttime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(starttime, '%Y-%m-%d %H:%M:%S.%g') END AS st, CASE WHEN regexp_full_match(stoptime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(stoptime, '%Y-%m-%d %H:%M:%S.%g') END AS sp FROM d
), L AS (
  SELECT tripduration, st AS starttime, sp AS stoptime, start_station_id, start_station_name, start_station_latitude,
         start_station_longitude, end_station_id, end_station_name, end_station_latitude, end_station_longitude,
         bikeid, usertype, birth_year, gender, source_file,
         regexp_extract(source_file, '([0-9]{4})([0-9]{2})', 1) || '-' || regexp_extract(source_file, '([0-9]{4})([0-9]{2})', 2) AS file_month
  FROM chk WHERE st IS NOT NULL AND sp IS NOT NULL AND tripduration >= 0
), t AS (
  SELECT year(starttime) AS year, CASE WHEN isodow(starttime) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type,
         hour(starttime) AS hour, CAST(starttime AS DATE) AS date, tripduration FROM L
), dd AS (SELECT year, day_type, count(DISTINCT date) AS days FROM t GROUP BY 1, 2)
SELECT t.year::INT AS year, t.day_type, t.hour::INT AS hour, count(*) AS trips, any_value(dd.days) AS days,
       count(*)::DOUBLE / any_value(dd.days) AS trips_per_day, avg(tripduration) AS avg_duration
FROM t JOIN dd USING (year, day_type) GROUP BY 1, 2, 3
