-- Consecutive trips of a bike that start away from where the previous one ended, per day.
WITH d AS (SELECT DISTINCT * FROM bike_trips
), chk AS (
  SELECT *, CASE WHEN regexp_full_match(starttime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(starttime, '%Y-%m-%d %H:%M:%S.%g') END AS st, CASE WHEN regexp_full_match(stoptime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(stoptime, '%Y-%m-%d %H:%M:%S.%g') END AS sp FROM d
), L AS (
  SELECT tripduration, st AS starttime, sp AS stoptime, start_station_id, start_station_name, start_station_latitude,
         start_station_longitude, end_station_id, end_station_name, end_station_latitude, end_station_longitude,
         bikeid, usertype, birth_year, gender, source_file,
         regexp_extract(source_file, '([0-9]{4})([0-9]{2})', 1) || '-' || regexp_extract(source_file, '([0-9]{4})([0-9]{2})', 2) AS file_month
  FROM chk WHERE st IS NOT NULL AND sp IS NOT NULL AND tripduration >= 0
), o AS (
  SELECT bikeid, CAST(starttime AS DATE) AS date, start_station_id,
         lag(end_station_id) OVER (PARTITION BY bikeid ORDER BY starttime, stoptime, end_station_id NULLS FIRST, start_station_id NULLS FIRST) AS prev_end
  FROM L
)
SELECT date, count(*) AS relocations, count(DISTINCT bikeid) AS bikes FROM o
WHERE prev_end IS NOT NULL AND start_station_id IS NOT NULL AND prev_end <> start_station_id GROUP BY date
